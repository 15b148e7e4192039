"""Sources interleaved by target weights, never more than a block away from them.

Documents of a source form blocks, one to a slot.  An ideal flow gives each
source its exact weight at every moment, and what a source that has run out had
goes to the others.  A block may run from the slot in which the flow begins it and
must run by the slot in which the flow ends it; of the blocks that may run, the one
with the earliest deadline does (Pfair scheduling).  What has run before a given
slot follows from the flow alone, so stretches of slots are planned side by side.
Every document has exactly one place.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.session import cut_lineage

# Slots planned together in one task.
STRETCH = 50_000
# Neighbouring blocks of a source whose slots are stored as one row at most.
PIECE = 1024
# Sources without a given weight that take part by themselves at most; the others form a bundle.
SOURCES = 1000
# Documents numbered together in one task.
BUCKET_ROWS = 200_000
# Plans of up to this many blocks are sent to every executor (about 64 MB); longer ones are joined by shuffle.
BROADCAST_BLOCKS = 8_000_000
# Amounts this near to a whole number of blocks are that number.
_NEAR = 1e-6


def _floor(x: np.ndarray) -> np.ndarray:
    return np.floor(x + _NEAR).astype(np.int64)


def _ceil(x: np.ndarray) -> np.ndarray:
    return np.ceil(x - _NEAR).astype(np.int64)


def _numbered(first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Source and number of the blocks from ``first`` to ``stop`` (exclusive) of each source."""
    count = stop - first
    source = np.repeat(np.arange(len(count)), count)
    return source, np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count) + first[source]


class Flow:
    """The ideal flow of some sources' blocks by weight, and the slots that keep within one block of it."""

    def __init__(self, blocks: list[int], weights: list[float]):
        self.blocks, self.weights = np.array(blocks, np.float64), np.array(weights, np.float64)
        self.slots = int(self.blocks.sum())
        # The flow's own time, in which a source of weight w passes w blocks in each unit until it runs out.
        ends = self.blocks / self.weights
        order = np.argsort(ends)
        speed = np.cumsum(self.weights[order][::-1])[::-1]
        self.times = np.append(0.0, ends[order])
        self.passed = np.append(0.0, np.cumsum(np.diff(self.times) * speed))

    def amounts(self, slots: np.ndarray) -> np.ndarray:
        """Blocks of each source (columns) that have passed when ``slots`` (rows) have."""
        return np.minimum(self.blocks, np.interp(slots, self.passed, self.times)[:, None] * self.weights)

    def reached(self, source: np.ndarray, block: np.ndarray) -> np.ndarray:
        """The slots that have passed when ``block`` blocks of ``source`` have."""
        return np.interp(block / self.weights[source], self.times, self.passed)

    def before(self, slot: int) -> np.ndarray:
        """How many blocks of each source run before ``slot``.

        Blocks that the flow has ended by then do.  Of those it has only begun,
        the ones with the earliest deadlines do, as far as the slots since their
        release have room beside the blocks that must run there.
        """
        amount = self.amounts(np.array([slot]))[0]
        whole = _floor(amount)
        begun = np.flatnonzero(amount - whole > _NEAR)
        missing = slot - int(whole.sum())
        if not missing:
            return whole
        release, deadline = np.minimum(slot - 1, _floor(self.reached(begun, whole[begun]))), _ceil(self.reached(begun, whole[begun] + 1))
        since, at = np.unique(release, return_inverse=True)
        # Slots from each one on until `slot`, less the blocks that are released and must run there.
        first = np.minimum(whole, _ceil(self.amounts(since[:1])[0]))
        released = np.bincount(_floor(self.reached(*_numbered(first, whole))) - since[0], minlength=slot - since[0])
        free = np.cumsum(1 - released[::-1])[::-1][: since[-1] - since[0] + 1]
        room = np.minimum.reduceat(free, np.append(0, since[:-1] - since[0] + 1))
        for k in np.argsort(deadline, kind="stable"):
            if missing and room[: at[k] + 1].min() > 0:
                room[: at[k] + 1] -= 1
                whole[begun[k]] += 1
                missing -= 1
        return whole

    def plan(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """The source and the number within it of the block in each slot from ``low`` to ``high`` (exclusive)."""
        first, stop = self.before(low), self.before(high)
        source, block = _numbered(first, stop)
        release, deadline = _floor(self.reached(source, block)), _ceil(self.reached(source, block + 1))
        order = np.argsort(release, kind="stable")
        coming = list(zip(release[order].tolist(), deadline[order].tolist(), order.tolist(), strict=True))
        waiting: list[tuple[int, int]] = []
        out, n = [], 0
        for slot in range(low, high):
            while n < len(coming) and (coming[n][0] <= slot or not waiting):
                heapq.heappush(waiting, coming[n][1:])
                n += 1
            out.append(heapq.heappop(waiting)[1])
        return source[out], block[out]


def _pieces(batches: Iterator[pa.RecordBatch], flow: Flow) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in batch.column("id").to_pylist():
            source, block = flow.plan(low, min(flow.slots, low + STRETCH))
            order = np.lexsort((block, source))
            source, block = source[order], block[order]
            begins = np.flatnonzero(np.diff(source, prepend=-1) | np.diff(block // PIECE, prepend=-1))
            places = pa.ListArray.from_arrays(pa.array(np.append(begins, len(order)), pa.int32()), pa.array(order + low, pa.int64()))
            yield pa.record_batch([pa.array(source[begins], pa.int32()), pa.array(block[begins] // PIECE), pa.array(block[begins]), places], names=["flow_source", "piece", "first", "places"])


def planned(spark: SparkSession, flow: Flow) -> DataFrame:
    """The slots of all blocks: ``flow_source``, ``piece`` (of ``PIECE`` blocks), ``first`` block, and ``places`` from that block on."""
    tasks = max(1, min(1000, -(-flow.slots // STRETCH)))
    starts = spark.range(0, flow.slots, STRETCH, tasks)
    return cut_lineage(starts.mapInArrow(lambda b: _pieces(b, flow), "flow_source int, piece long, first long, places array<long>"))


def mixed_sources(docs: DataFrame, weights: dict[str, float] | None = None, source: str = "source", block: int = 16, power: float = 0.5) -> DataFrame:
    """``docs`` with their places in a mixture of sources that follows ``weights``.

    Adds ``mix_slot`` (the block's place) and ``mix_position`` (the document's;
    sort by it to read the mixture), in place of columns of these names.  At every slot, each source has had less
    than one block of ``block`` documents more or fewer than its weight says, as
    long as none has run out; from then on this holds among the rest.  Within a
    source, documents come in an order that hashing their columns gives.

    Without ``weights``, a source weighs as its number of documents to
    ``power``, which brings small sources forward.  Null counts as a source.
    Sources that ``weights`` doesn't name get the least weight given together, and
    share it in the same way.  Those beyond the ``SOURCES`` largest run as a bundle,
    in which each stays within a block of its own weight as well.
    """
    spark = docs.sparkSession
    # A key that is never null, also for null sources.
    key = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    counts = cut_lineage(docs.groupBy(key.alias("mix_key")).agg(F.count(F.lit(1)).alias("n")))
    given = {f"={name}": float(w) for name, w in (weights or {}).items() if w > 0}
    named = spark.createDataFrame(list(given.items()), "mix_key string, weight double")
    others = counts.join(F.broadcast(named), "mix_key", "left_anti").withColumn("share", F.pow("n", F.lit(power)))
    shares, rest = others.agg(F.sum("share"), F.sum("n")).first()
    scale = min(given.values()) / shares if given and shares else 1.0
    sources = [(r["mix_key"], r["n"], r["weight"]) for r in counts.join(F.broadcast(named), "mix_key").collect()]  # one row for each weight
    for r in others.orderBy(F.desc("n"), "mix_key").limit(SOURCES).collect():  # bounded by SOURCES
        sources.append((r["mix_key"], r["n"], scale * r["share"]))
        rest, shares = rest - r["n"], shares - r["share"]
    numbers = spark.createDataFrame([(k, i + 1) for i, (k, _, _) in enumerate(sources)], "mix_key string, mix_source int")
    rows = {i + 1: (n, w) for i, (_, n, w) in enumerate(sources)}
    buckets = sum(n for n, _ in rows.values()) // BUCKET_ROWS + 16

    # The row travels as one value, so that its own column names can't clash with those used here.
    packed = docs.select(F.struct(*docs.columns).alias("mix_row"), key.alias("mix_key")).join(F.broadcast(numbers), "mix_key", "left")
    packed = packed.withColumn("mix_mark", F.xxhash64("mix_row"))
    marked = packed.where("mix_source is not null").select(
        "mix_row", "mix_source", "mix_mark", F.lit(0.0).alias("mix_time"), F.pmod("mix_mark", F.lit(buckets)).alias("mix_bucket")
    )
    if rest:
        rows[0] = (rest, scale * shares)
        own = Window.partitionBy("mix_key")  # at most one row in SOURCES
        phase = (F.pmod(F.xxhash64("mix_key"), F.lit(1 << 20)) + 0.5) / (1 << 20)
        time = (F.row_number().over(own.orderBy("mix_mark")) - 1 + phase) / F.pow(F.count(F.lit(1)).over(own), F.lit(power))
        bundled = packed.where("mix_source is null").select("mix_row", F.lit(0).alias("mix_source"), "mix_mark", time.alias("mix_time"))
        # In a unit of time, as many documents pass as all weights together say, or fewer.
        bundled = bundled.withColumn("mix_bucket", F.floor(F.col("mix_time") * shares / BUCKET_ROWS))
        marked = marked.unionByName(bundled)
    sizes = marked.groupBy("mix_source", "mix_bucket").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("mix_source").orderBy("mix_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("mix_source", "mix_bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("mix_before"))
    in_bucket = Window.partitionBy("mix_source", "mix_bucket").orderBy("mix_time", "mix_mark")

    names = sorted(rows)
    flow = Flow([-(-rows[s][0] // block) for s in names], [rows[s][1] for s in names])
    order = spark.createDataFrame([(i, s) for i, s in enumerate(names)], "flow_source int, mix_source int")
    places = planned(spark, flow).join(F.broadcast(order), "flow_source").drop("flow_source")
    if flow.slots <= BROADCAST_BLOCKS:
        places = F.broadcast(places)
    nth = F.col("mix_before") + F.row_number().over(in_bucket) - 1
    numbered = marked.join(before, ["mix_source", "mix_bucket"]).withColumn("mix_nth", nth).withColumn("mix_block", F.floor(F.col("mix_nth") / block))
    inside = F.col("mix_block") - F.col("first")
    placed = numbered.withColumn("piece", F.floor(F.col("mix_block") / PIECE)).join(places, ["mix_source", "piece"])
    placed = placed.where((inside >= 0) & (inside < F.size("places"))).withColumn("mix_slot", F.element_at("places", (inside + 1).cast("int")))
    kept = [F.col("mix_row")[c].alias(c) for c in docs.columns if c not in ("mix_slot", "mix_position")]
    return placed.select(*kept, "mix_slot", (F.col("mix_slot") * block + F.col("mix_nth") % block).alias("mix_position"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table as a mixture of its sources."""
    return mixed_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
