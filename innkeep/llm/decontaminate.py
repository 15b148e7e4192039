"""Texts that hold items of a benchmark: SimHash of item-sized windows, found through Hamming blocks.

Every text is read whole.  Wherever it has a word shingle that some item has,
windows of that item's length slide over the place.  Each window gets a SimHash
of its words; eight 8-bit blocks, each looked up with every single bit flipped,
find all items whose fingerprint differs in at most 15 of 64 bits.  What is
found is compared exactly, with shingles weighted by how few different items of
the whole benchmark share them.
Windows elsewhere share nothing with any item, so leaving them out loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.graph import join_ids
from innkeep.llm.words import mixed, rows_of_words, runs_of
from innkeep.session import cut_lineage

BLOCKS, RADIUS = 8, 15
# Benchmark text that one pass over the texts looks for; a larger benchmark takes several passes.
PASS_BYTES = 16 << 20
_FILTER_BITS = 24


def fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """SimHash of every window of ``length`` words."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    total = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(total[length:] - total[:-length] > 0, axis=1).view(np.uint64).ravel()


class Items:
    """Shingles and fingerprints of benchmark items, and their index of Hamming blocks.

    ``common`` has the shingles that several items of the benchmark hold, in
    order, and how many do.
    """

    def __init__(self, texts: list[tuple[int, str]], words: int, common: tuple[np.ndarray, np.ndarray]):
        self.common, self.held = common
        self.ids, self.sets, self.lengths, prints = [], [], [], []
        column = pa.array([t for _, t in texts], pa.large_string())
        for row, hashes, _ in rows_of_words(column):
            if len(hashes) >= words:
                self.ids.append(texts[row][0])
                self.lengths.append(len(hashes))
                self.sets.append(np.unique(runs_of(hashes, words)))
                prints.append(fingerprints(hashes, len(hashes))[0])
        self.lengths, self.prints = np.array(self.lengths, np.int64), np.array(prints, np.uint64)
        every = np.concatenate([*self.sets, np.zeros(0, np.uint64)])
        self.shingles = np.unique(every)
        owner = np.repeat(np.arange(len(self.sets)), [len(s) for s in self.sets])
        order = np.argsort(every, kind="stable")
        self.owners, self.first = owner[order], np.searchsorted(every[order], self.shingles)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.shingles >> np.uint64(64 - _FILTER_BITS)] = True
        self.blocks: dict[tuple[int, int], list[int]] = {}
        for item, block in enumerate(self.prints.view(np.uint8).reshape(-1, BLOCKS)):
            for b, value in enumerate(block.tolist()):
                for near in (value, *(value ^ 1 << k for k in range(8))):
                    self.blocks.setdefault((b, near), []).append(item)

    def weight(self, shingles: np.ndarray) -> float:
        """Summed weight; a shingle that one item has, or none, counts 1."""
        if not len(self.common):
            return float(len(shingles))
        at = np.minimum(np.searchsorted(self.common, shingles), len(self.common) - 1)
        return float(np.where(self.common[at] == shingles, 1.0 / self.held[at], 1.0).sum())

    def near(self, prints: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
        """Windows and items of ``length`` words whose fingerprints differ in at most ``RADIUS`` bits."""
        for value in np.unique(prints):
            parts = np.array([value]).view(np.uint8).tolist()
            found = {i for b, v in enumerate(parts) for i in self.blocks.get((b, v), ()) if self.lengths[i] == length}
            found = [i for i in found if (int(self.prints[i]) ^ int(value)).bit_count() <= RADIUS]
            if found:
                for window in np.flatnonzero(prints == value):
                    yield from ((int(window), i) for i in found)

    def found_in(self, hashes: np.ndarray, words: int, similarity: float) -> dict[int, tuple[float, int]]:
        """For each item that the text holds, its best similarity and the window's first word."""
        if len(hashes) < words or not len(self.shingles):
            return {}
        runs = runs_of(hashes, words)
        hits = np.flatnonzero(self.filter[runs >> np.uint64(64 - _FILTER_BITS)])
        if not len(hits):
            return {}
        at = np.minimum(np.searchsorted(self.shingles, runs[hits]), len(self.shingles) - 1)
        known = self.shingles[at] == runs[hits]
        hits, at = hits[known], at[known]
        ends = np.append(self.first, len(self.owners))
        spots: dict[int, list[int]] = {}
        for place, k in zip(hits.tolist(), at.tolist(), strict=True):
            for length in set(self.lengths[self.owners[ends[k] : ends[k + 1]]].tolist()):
                spots.setdefault(length, []).append(place)
        best: dict[int, tuple[float, int]] = {}
        for length, places in spots.items():
            breaks = np.flatnonzero(np.diff(places) > length) + 1
            for group in np.split(np.array(places), breaks):
                low = max(0, int(group[0]) + words - length)
                part = hashes[low : int(group[-1]) + length]
                if len(part) < length:  # the text ends or begins inside the item
                    low = max(0, len(hashes) - length)
                    part = hashes[low:]
                size = min(length, len(part))
                for window, item in self.near(fingerprints(part, size), length):
                    here = np.unique(runs_of(part[window : window + size], words))
                    shared = self.weight(np.intersect1d(here, self.sets[item], assume_unique=True))
                    score = shared / (self.weight(here) + self.weight(self.sets[item]) - shared)
                    if score >= similarity and score > best.get(item, (0.0, 0))[0]:
                        best[item] = (score, low + window)
        return best


def _shingles(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, hashes, _ in rows_of_words(batch.column("text")):
            if len(hashes) >= words:
                own = np.unique(runs_of(hashes, words))
                item = np.full(len(own), mixed(own).sum(dtype=np.uint64))
                yield pa.record_batch([pa.array(own.view(np.int64)), pa.array(item.view(np.int64))], names=["shingle", "item"])


def common_shingles(items: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that several items hold, in order, and how many do; items with the same shingles are one."""
    each = items.select("text").distinct().mapInArrow(lambda b: _shingles(b, words), "shingle long, item long").distinct()
    rows = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("held")).where("held > 1").toArrow()
    shingles, held = rows["shingle"].to_numpy().view(np.uint64), rows["held"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], held[order]


def _search(
    batches: Iterator[pa.RecordBatch], items: list[tuple[int, str]], words: int, similarity: float, common: tuple[np.ndarray, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    index = Items(items, words, common)
    for batch in batches:
        ids, rows = batch.column("doc_id").to_pylist(), []
        for row, hashes, _ in rows_of_words(batch.column("text")):
            rows += [(ids[row], index.ids[i], score, place) for i, (score, place) in index.found_in(hashes, words, similarity).items()]
        columns = list(zip(*rows, strict=True)) or [[], [], [], []]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "item_id", "similarity", "first_word"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Every text and benchmark item such that a window of the text is at least ``similarity`` like the item.

    Returns ``doc_id``, ``item_id``, ``similarity`` (weighted Jaccard of
    ``words``-word shingles, the best window) and ``first_word`` (where that
    window begins, counted from 0).  Texts without a match have no row.  Null
    and blank texts match nothing, nor do items of fewer than ``words`` words,
    which are phrases that any text may hold.  Items that repeat an ``item_id``
    each count; an item that stands in the benchmark several times is found as if
    it stood there once.  Other columns are ignored.
    """
    items = benchmark.where("text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    common = common_shingles(items, words)
    found = []
    for part in range(passes):
        some = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()]  # one pass's share of the text
        if some or part == 0:
            found.append(
                docs.select("doc_id", "text").mapInArrow(
                    lambda b, some=some: _search(b, some, words, similarity, common), "doc_id long, item_id long, similarity double, first_word long"
                )
            )
    return reduce(DataFrame.unionByName, found)


def without_benchmark_texts(docs: DataFrame, benchmark: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the texts that hold a benchmark item."""
    held = cut_lineage(benchmark_matches(docs, benchmark, words, similarity).select("doc_id").distinct())
    return join_ids(docs, held, "doc_id", "left_anti").select(docs.columns)


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items held by the whole ``documents`` table."""
    return benchmark_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
