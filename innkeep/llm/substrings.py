"""Passages that repeat across texts, found through content-defined chunks.

A gear hash rolls over the bytes of every text, and a chunk ends where the hash
is the largest of some ``WINDOW`` neighbouring ones.  Such places depend only on
the bytes around them, so the chunks of a copied passage are the same wherever it
stands, whatever was inserted before it.  Chunks are grouped by digest, and
neighbouring chunks that other texts hold too join into one run.  Every passage of
``2 * WINDOW + MEMORY - 1`` bytes holds a whole such chunk.  Where a run ends, the
bytes beyond it are compared with those around the same chunk in other texts, which
gives the passage its true edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.llm.words import SLICE_BYTES, mixed, text_bytes
from innkeep.session import cut_lineage

# Bytes that a gear hash depends on, and neighbouring hashes of which the largest ends a chunk.
MEMORY, WINDOW = 8, 71
# A shorter chunk is named by this many bytes that end with it, as a few letters are in every text.
LEAST_NAMED = 16
# Bytes beyond a run that may still belong to its passage; more would hold another common chunk.
MARGIN = 80
# Edges are found to within this many bytes, on the inner side.
STEP = 4

_RNG = np.random.Generator(np.random.PCG64(20240611))
_GEAR = _RNG.integers(0, 2**32, 256, dtype=np.uint32)
_DIGEST = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _RNG.integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte, ``h = 16 h + gear[byte]`` in 32 bits, for all bytes at once."""
    h = _GEAR[data]
    for step in (1, 2, 4):
        h[step:] += h[:-step] << np.uint32(4 * step)
    return h


def _largest(hashes: np.ndarray) -> np.ndarray:
    """Places that hold the largest hash of ``WINDOW`` neighbours, the last of equal ones."""
    top, width = hashes.astype(np.uint64) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64), 1
    while width * 2 <= WINDOW:
        top = np.maximum(top[:-width], top[width:])
        width *= 2
    top = np.maximum(top[: len(hashes) - WINDOW + 1], top[WINDOW - width :])
    at = (top & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return at[np.flatnonzero(np.diff(at, prepend=-1))]


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """First bytes of the chunks of one text; no chunk is longer than ``WINDOW``."""
    if len(data) <= WINDOW:
        return np.zeros(min(1, len(data)), np.int64)
    h = gear_hashes(data)
    slices = range(0, len(h) - WINDOW + 1, SLICE_BYTES)
    ends = np.unique(np.concatenate([_largest(h[at : at + SLICE_BYTES + WINDOW - 1]) + at for at in slices]))
    # Text that repeats itself has an end in every period; as many short ones as LEAST_NAMED bytes hold make one chunk.
    gaps = np.diff(ends, prepend=-1)
    again = (h[ends] == h[np.roll(ends, 1)]) & (gaps == np.roll(gaps, 1))
    again[0] = False
    if again.any():
        place = np.arange(len(ends))
        nth = place - np.maximum.accumulate(np.where(again, 0, place))
        ends = ends[(nth % np.maximum(LEAST_NAMED // gaps, 1) == 0) | ~np.append(again[1:], False)]
    return np.concatenate([[0], ends[ends < len(data) - 1] + 1])


def digests(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit digest of the bytes of each chunk, or of the last ``LEAST_NAMED`` bytes up to its end."""
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    sums = np.add.reduceat(_DIGEST[data] * _PLACE[place], starts)
    ends = np.append(starts[1:], len(data))
    short = np.flatnonzero((ends - starts < LEAST_NAMED) & (ends >= LEAST_NAMED))
    named = data[ends[short, None] + np.arange(-LEAST_NAMED, 0)]
    sums[short] = (_DIGEST[named] * _PLACE[:LEAST_NAMED]).sum(axis=1, dtype=np.uint64) + np.uint64(1)
    return mixed(sums + (ends - starts).astype(np.uint64))


def _chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, ends = text_bytes(batch.column("text"))
        ids = batch.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
        rows, held = [], 0
        for row in range(len(ends) - 1):
            text = data[ends[row] : ends[row + 1]]
            if len(text):
                starts = chunk_starts(text)
                rows.append((row, digests(text, starts), starts, np.diff(starts, append=len(text))))
                held += len(text)
            if rows and (held > 16 * SLICE_BYTES or row == len(ends) - 2):
                which = np.repeat([r[0] for r in rows], [len(r[1]) for r in rows])
                digest, start, size = (np.concatenate([r[k] for r in rows]) for k in (1, 2, 3))
                yield pa.record_batch(
                    {"digest": digest.view(np.int64), "doc_id": ids[which], "start": start.astype(np.int64), "size": size.astype(np.int32)}
                )
                rows, held = [], 0


def _beyond(length: Column) -> Column:
    """A key of an edge's chunk and the ``length`` bytes beyond it."""
    bytes_ = F.when(F.col("side") == 0, F.substring("beyond", -length, length)).otherwise(F.substring("beyond", F.lit(1), length))
    return F.xxhash64("digest", "side", bytes_)


def edge_margins(docs: DataFrame, found: DataFrame, runs: DataFrame) -> DataFrame:
    """How far the passages of ``runs`` reach beyond their chunks: ``doc_id``, ``side`` (0 left, 1 right), ``at`` and ``margin``.

    Texts that hold the chunk at a run's edge are compared by keys of 4, 8, 12, ...
    bytes beyond it, so texts are never paired with each other.
    """
    sides = lambda left, right: F.explode(F.array(F.struct(F.lit(0).alias("side"), *left), F.struct(F.lit(1).alias("side"), *right)))
    edges = runs.select("doc_id", sides([F.col("first").alias("digest"), F.col("start").alias("at")], [F.col("last").alias("digest"), F.col("end").alias("at")]).alias("e"))
    edges = edges.select("doc_id", "e.*")
    spots = found.select("doc_id", "digest", sides([F.col("start").alias("at")], [F.col("end").alias("at")]).alias("e")).select("doc_id", "digest", "e.*")
    spots = spots.join(cut_lineage(edges.select("digest", "side").distinct()), ["digest", "side"])  # stored, as the common chunks are
    spots = spots.join(edges.select("doc_id", "side", "at", F.lit(True).alias("edge")), ["doc_id", "side", "at"], "left")
    text = F.col("text").cast("binary")
    low = F.when(F.col("side") == 0, F.greatest(F.col("at") - MARGIN, F.lit(0))).otherwise(F.col("at")).cast("int")
    size = F.when(F.col("side") == 0, F.least(F.col("at"), F.lit(MARGIN))).otherwise(F.lit(MARGIN)).cast("int")
    beyond = docs.join(spots, "doc_id").select("doc_id", "digest", "side", "at", "edge", F.substring(text, low + 1, size).alias("beyond"))
    beyond = cut_lineage(beyond.where(F.length("beyond") >= STEP))
    lengths = F.explode(F.sequence(F.lit(STEP), F.length("beyond"), F.lit(STEP)))
    keyed = beyond.withColumn("margin", lengths).withColumn("key", _beyond(F.col("margin")))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("key")
    return keyed.where("edge").select("key", "doc_id", "side", "at", "margin").join(shared, "key").groupBy("doc_id", "side", "at").agg(F.max("margin").alias("margin"))


def repeated_passages(docs: DataFrame, least_bytes: int = 150) -> DataFrame:
    """Passages that another text holds as well, one row for each passage and text.

    Returns ``doc_id``, ``start`` and ``end`` (bytes of the UTF-8 text, end
    exclusive), ``first_doc_id`` (smallest ``doc_id`` that shares part of it) and
    ``repeats`` (whether the passage is at least as much in earlier texts as
    ``least_bytes`` ask, so that this copy can go).  Only passages of
    ``least_bytes`` or more count.  Each edge is less than ``STEP`` bytes inside the
    true one, or up to ``WINDOW`` bytes where the text repeats itself.  Passages that
    touch are one, as are a passage and a neighbouring chunk that any text holds.  Repeats within one
    text don't count.  Null and empty texts and rows without a ``doc_id`` hold
    nothing.  Rows that repeat a ``doc_id`` with its text are one.  Other columns
    are ignored.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    kind = "digest long, doc_id long, start long, size int"
    chunks = cut_lineage(docs.mapInArrow(_chunk, kind))
    shared = chunks.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last")).where("first_doc_id < last")
    # Stored, so that the join shuffles both sides and can split a very common chunk over many tasks.
    found = chunks.join(cut_lineage(shared.drop("last")), "digest").select("digest", "doc_id", "start", (F.col("start") + F.col("size")).alias("end"), "first_doc_id")
    found = cut_lineage(found)
    in_text = Window.partitionBy("doc_id").orderBy("start", "end")
    begins = F.coalesce((F.lag("end").over(in_text) < F.col("start")).cast("int"), F.lit(1))
    runs = cut_lineage(
        found.repartition("doc_id").distinct()
        .withColumn("begins", begins)
        .withColumn("run", F.sum("begins").over(in_text))
        .groupBy("doc_id", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min_by("digest", "start").alias("first"),
            F.max_by("digest", "end").alias("last"),
            F.min("first_doc_id").alias("first_doc_id"),
            F.sum(F.when(F.col("first_doc_id") < F.col("doc_id"), F.col("end") - F.col("start")).otherwise(0)).alias("earlier"),
        )
    )
    margins = cut_lineage(edge_margins(docs, found, runs))
    side = lambda n, at, name: margins.where(F.col("side") == n).select("doc_id", F.col("at").alias(at), F.col("margin").alias(name))
    wide = runs.join(side(0, "start", "left"), ["doc_id", "start"], "left").join(side(1, "end", "right"), ["doc_id", "end"], "left").na.fill(0, ["left", "right"])
    wide = wide.withColumns({"start": F.col("start") - F.col("left"), "end": F.col("end") + F.col("right")})
    reach = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (
        wide.withColumn("begins", F.coalesce((reach < F.col("start")).cast("int"), F.lit(1)))
        .withColumn("passage", F.sum("begins").over(in_text))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("first_doc_id").alias("first_doc_id"),
            F.sum(F.when(F.col("earlier") > 0, F.col("earlier") + F.col("left") + F.col("right")).otherwise(0)).alias("earlier"),
        )
        .where(F.col("end") - F.col("start") >= least_bytes)
        .select("doc_id", "start", "end", "first_doc_id", (F.col("earlier") >= least_bytes).alias("repeats"))
    )


def repeated_document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages that repeat across the whole ``documents`` table."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
