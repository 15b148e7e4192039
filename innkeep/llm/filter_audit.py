"""How text filters overlap: what each one removes at each place of every order, and what that costs.

A text gets a bit for every filter it fails, and all orders are worked out from
the counts of these masks alone.  Four filters look at one text.  The fifth fails
copies of a text with a smaller id anywhere in the table, found in radix tries:

1. Prefixes of 1, 2, 4, ... bytes are weighed over the whole table, and each text
   belongs to its shortest prefix that few enough others share.  Such a prefix is a
   range of the texts in order, and no range is large, however many begin alike.
2. Each task inserts its texts into a trie, which settles most copies where they lie
   and passes on one of each text, so a text that fills a third of the table
   reaches its range once from every task.
3. Each range gets one trie of its full texts, with the smallest id at each end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
# Bytes of text in one range, and in one task's first trie.
RANGE_BYTES, TRIE_BYTES = 1 << 20, 32 << 20
# Ranges widen so that no more prefixes of one length than this are too heavy (each is 8 bytes in every task).
HEAVY_PREFIXES = 1_000_000
# Bytes of text sent on together.
BATCH_BYTES = 4 << 20

_UPPER = bytes(range(65, 91))
_SYMBOLS = b"#$%&*|"
_LATER_BYTES = bytes(range(0x80, 0xC0))  # bytes of a character after its first


def text_mask(text: bytes) -> int:
    """The bits of the filters A to D that a UTF-8 text fails.

    A: under 100 words.  B: under 80 distinct words for each 100.  C: over 10
    capitals A-Z for each 100 characters.  D: any of ``# $ % & * |``.
    """
    words = text.split()  # of bytes, at spaces and at tabs to carriage returns
    capitals = len(text) - len(text.translate(None, _UPPER))
    characters = len(text.translate(None, _LATER_BYTES))
    fails = (
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * capitals > 10 * characters,
        len(text.translate(None, _SYMBOLS)) < len(text),
    )
    return sum(1 << bit for bit, failed in enumerate(fails) if failed)


class _Node:
    __slots__ = ("label", "below", "least", "holders")

    def __init__(self, label: bytes, below: dict[int, _Node]):
        self.label, self.below = label, below
        self.least = None  # the smallest id of this text; None where no text ends
        self.holders: dict[tuple, int] = {}  # what was given with that id, and how often


class TextTrie:
    """A compressed trie of whole texts that holds the smallest id of each at its end."""

    def __init__(self):
        self.root = _Node(b"", {})
        self.size = 0  # bytes of labels

    def _end_of(self, text: bytes) -> _Node:
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = _Node(text[at:], {})
                self.size += len(text) - at + 200
                return child
            if not text.startswith(child.label, at):
                low, high = 1, min(len(child.label), len(text) - at)  # the shared length lies between these
                while low < high:
                    middle = (low + high + 1) // 2
                    if text.startswith(child.label[:middle], at):
                        low = middle
                    else:
                        high = middle - 1
                upper = node.below[text[at]] = _Node(child.label[:low], {child.label[low]: child})
                child.label = child.label[low:]
                child = upper
            node, at = child, at + len(child.label)
        return node

    def insert(self, text: bytes, key: float, holder: tuple, n: int = 1) -> Iterator[tuple[float, tuple, int]]:
        """Add ``n`` rows of a text, and yield those rows with it whose id is now known not to be the smallest."""
        end = self._end_of(text)
        if end.least is None or key < end.least:
            for other, count in end.holders.items():
                yield end.least, other, count
            end.least, end.holders = key, {holder: n}
        elif key == end.least:
            end.holders[holder] = end.holders.get(holder, 0) + n
        else:
            yield key, holder, n

    def texts(self) -> Iterator[tuple[bytes, float, tuple, int]]:
        """Every text with its smallest id and the rows of that id."""
        waiting = [(self.root, b"")]
        while waiting:
            node, before = waiting.pop()
            text = before + node.label
            for holder, n in node.holders.items():
                yield text, node.least, holder, n
            waiting += [(child, text) for child in node.below.values()]


_ROWS = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("mask", pa.int32()), ("n", pa.int64()), ("range_key", pa.int64()), ("text", pa.binary())])


def _batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[5] or b"")
        if size >= BATCH_BYTES:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), _ROWS)], schema=_ROWS)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), _ROWS)], schema=_ROWS)


def _settled(found: Iterable[tuple[float, tuple, int]]) -> Iterator[tuple]:
    """Rows of copies: their filter is marked and their text is dropped."""
    for key, (part, mask, _), n in found:
        yield None if key == np.inf else key, part, mask | COPY, n, None, None


def _first_tries(batches: Iterator[pa.RecordBatch], heavy: np.ndarray) -> Iterator[tuple]:
    trie = TextTrie()

    def passed_on() -> Iterator[tuple]:
        for text, key, (part, mask, range_key), n in trie.texts():
            yield None if key == np.inf else key, part, mask, n, range_key, text

    for batch in batches:
        prefixes = batch.column("prefixes")
        bounds = prefixes.offsets.to_numpy()
        hashes = prefixes.values.to_numpy()
        light = np.append(np.flatnonzero(~np.isin(hashes, heavy)), len(hashes))
        # The first light prefix of each text, or else its last entry, the whole text.
        chosen = hashes[np.minimum(light[np.searchsorted(light, bounds[:-1])], bounds[1:] - 1)].tolist()
        for key, part, text, range_key in zip(batch.column("doc_id").to_pylist(), batch.column("part").to_pylist(), batch.column("text"), chosen):
            text = text.as_py()
            yield from _settled(trie.insert(text, np.inf if key is None else key, (part, text_mask(text), range_key)))
            if trie.size > TRIE_BYTES:
                yield from passed_on()
                trie = TextTrie()
    yield from passed_on()


def _range_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    trie, current = TextTrie(), None

    def originals() -> Iterator[tuple]:
        for _, key, (part, mask, _), n in trie.texts():
            yield None if key == np.inf else key, part, mask, n, None, None

    for batch in batches:
        columns = [batch.column(f.name) for f in _ROWS]
        for key, part, mask, n, range_key, text in zip(*(c.to_pylist() for c in columns[:5]), columns[5]):
            if not text.is_valid:
                yield key, part, mask, n, None, None
                continue
            if range_key != current:
                yield from originals()
                trie, current = TextTrie(), range_key
            yield from _settled(trie.insert(text.as_py(), np.inf if key is None else key, (part, mask, None), n))
    yield from originals()


def _heavy_prefixes(texts: DataFrame) -> np.ndarray:
    """Hashes of the prefixes that more than a range's bytes of text begin with."""
    weights = texts.select(F.octet_length("text").alias("size"), F.explode("prefixes").alias("prefix")).groupBy("prefix").agg(F.sum("size").alias("size"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    heavy = weights.where(F.col("size") > max(RANGE_BYTES, total // HEAVY_PREFIXES)).select("prefix")
    return np.sort(np.array([r["prefix"] for r in heavy.toLocalIterator()], np.int64))


def failed_filters(docs: DataFrame, part: str = "lang") -> DataFrame:
    """The filters that each document fails: ``doc_id``, ``part``, ``mask`` and ``n``, the number of such rows.

    A null text counts as empty, and a null ``part`` becomes an empty string.  Of
    equal texts, all but those with the smallest ``doc_id`` fail filter E; rows that
    repeat that id keep their place beside it, and a null id counts as the largest.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length("text")
    lengths = F.when(size > 0, F.sequence(F.lit(0), F.floor(F.log2(size)).cast("int"))).otherwise(F.array().cast("array<int>"))
    prefixes = F.transform(lengths, lambda k: F.xxhash64(F.substring(F.col("text"), F.lit(1), F.pow(F.lit(2), k).cast("int"))))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    texts = texts.withColumn("prefixes", F.concat(prefixes, F.array(F.xxhash64("text"))))
    heavy = _heavy_prefixes(texts)
    rows = "doc_id long, part string, mask int, n long, range_key long, text binary"
    local = texts.mapInArrow(lambda b: _batches(_first_tries(b, heavy)), rows)
    dealt = local.withColumn("range_key", F.coalesce("range_key", F.xxhash64("doc_id", "mask"))).repartition("range_key").sortWithinPartitions("range_key")
    return dealt.mapInArrow(lambda b: _batches(_range_tries(b)), rows).select("doc_id", "part", "mask", "n")


def filter_interactions(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, for each ``part`` of ``failed_filters``.

    ``labels`` says which documents are good (``quality`` 1) and which toxic
    (``toxic`` 1); ids it lacks are neither, and of repeated ids any row counts.
    An empty table gives no rows.
    """
    spark = failed.sparkSession
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce((F.col("quality") == 1).cast("long"), F.lit(0))).alias("good"),
        F.max(F.coalesce((F.col("toxic") == 1).cast("long"), F.lit(0))).alias("toxic"),
    )
    masks = failed.join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")]
    )
    # What a filter does depends only on the set of filters before it, not on their order.
    bits = {letter: 1 << i for i, letter in enumerate(FILTERS)}
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = [(o, k + 1, bits[o[k]], sum(bits[x] for x in o[:k])) for o in orders for k in range(len(o))]
    sets = F.array(*[F.struct(F.lit(f).alias("filter"), F.lit(b).alias("before")) for f, b in sorted({s[2:] for s in steps})])
    each = masks.select("*", F.explode(sets).alias("at")).select("part", "mask", "n", "good", "toxic", "at.*")
    fails, gone = F.col("mask").bitwiseAND(F.col("filter")) > 0, F.col("mask").bitwiseAND(F.col("before")) > 0
    total = lambda test, column="n": F.sum(F.when(test, F.col(column)).otherwise(0))
    counted = each.groupBy("part", "filter", "before").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("mask") == F.col("filter")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    # Each set of earlier filters stands in so many orders: those of the filters before times those after.
    places = F.element_at(F.array(*[F.lit(factorial(k) * factorial(len(FILTERS) - 1 - k)) for k in range(len(FILTERS))]), (F.bit_count("before") + 1).cast("int"))
    counted = counted.withColumn("shapley", F.sum(F.col("removed") * places).over(Window.partitionBy("part", "filter")))
    ordered = spark.createDataFrame(steps, "filter_order string, step int, filter int, before int")
    return counted.join(F.broadcast(ordered), ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def document_filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The interactions of the five filters on the whole ``documents`` table, by language."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return filter_interactions(failed_filters(docs), labels)
