"""Texts whose sets of word n-grams overlap: an exact Jaccard self-join through prefix trees.

1. Each text becomes its set of n-gram hashes.  Equal sets are one *class*,
   which its smallest ``doc_id`` stands for.
2. Two sets that link must share several n-grams among the first few of each
   in hash order.  Only those few are shuffled, and only their counts decide
   which classes can have a partner at all.
3. What remains is keyed by its rarest shared n-grams and size, which groups
   the classes that may link.
4. Each group's full sets are stored in a prefix tree, the commonest n-gram
   first, and the tree is walked once for all sets of the group together.  Sets
   share the overlap found on their common path, and a subtree is left as soon
   as its remaining length can't lift any set over the threshold.

No step drops a possible link, and pairs are never written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.llm.graph import components, join_ids
from innkeep.llm.words import rows_of_words, runs_of
from innkeep.session import cut_lineage

# Of a set, the share by which the part compared first is longer than one common n-gram needs.
EXTRA = 10
# N-grams that one prefix tree holds; a larger group is dealt into blocks, and each pair of blocks gets a tree.
TREE_NGRAMS = 2_000_000


def least_partner(n, percent: int):
    """The size of the smallest set that a set of ``n`` can link with, and the fewest n-grams they share."""
    return -(-n * percent // 100)


def head_length(n, percent: int):
    """How many n-grams of a set of ``n``, in hash order, are compared first."""
    return np.minimum(n, n - least_partner(n, percent) + -(-n // EXTRA))


def head_shared(n, percent: int):
    """How many of those any partner shares at least."""
    return -(-least_partner(n, percent) // EXTRA)


def _summaries(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, heads = [], [], []
        for _, hashes, _ in rows_of_words(batch.column("text")):
            grams = np.unique(runs_of(hashes, words))
            sizes.append(len(grams))
            digests.append(xxhash.xxh3_128_digest(grams) if len(grams) else None)
            heads.append(grams[: head_length(len(grams), percent)].view(np.int64))
        lengths = np.cumsum([0, *map(len, heads)])
        flat = np.concatenate(heads) if heads else np.zeros(0, np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "n_shingles": pa.array(sizes, pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "head": pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(flat)),
            }
        )


def _full_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.unique(runs_of(hashes, words)).view(np.int64) for _, hashes, _ in rows_of_words(batch.column("text"))]
        lengths = np.cumsum([0, *map(len, sets)])
        flat = np.concatenate(sets) if sets else np.zeros(0, np.int64)
        kept = [batch.column(c) for c in ("doc_id", "cluster", "copies", "blocks")]
        grams = pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(flat))
        yield pa.record_batch([*kept, grams], names=["doc_id", "cluster", "copies", "blocks", "grams"])


def tree_links(sets: list[np.ndarray], side: np.ndarray, copies: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set, how many texts it links with and the number of a set in its component.

    ``side`` is the block of each set; with two blocks, only links between them count.
    """
    size = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), size)
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(np.argsort(-count, kind="stable"), kind="stable")
    shared = count[gram] > 1
    rank, owner = order[gram[shared]], owner[shared]
    by_gram = np.argsort(rank, kind="stable")
    holders, first = owner[by_gram], np.searchsorted(rank[by_gram], np.arange(int((count > 1).sum()) + 1))
    by_set = np.lexsort((rank, owner))
    paths = np.split(rank[by_set], np.searchsorted(owner[by_set], np.arange(1, len(sets))))
    leaves = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
    depth = np.array([len(paths[i]) for i in leaves])
    common = np.zeros(len(leaves) + 1, np.int64)  # n-grams that a path shares with the one before it
    for k in range(1, len(leaves)):
        a, b = paths[leaves[k - 1]], paths[leaves[k]]
        m = min(len(a), len(b))
        differ = np.flatnonzero(a[:m] != b[:m])
        common[k] = differ[0] if len(differ) else m

    two_blocks = side.min() != side.max()
    links, parent = np.zeros(len(sets), np.int64), np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    # A node of the tree: its leaves from low to high, the n-grams read so far, and each set's overlap with them.
    nodes = [(0, len(leaves), 0, np.zeros(len(sets), np.int64))]
    leaf_size = size[leaves]
    while nodes:
        low, high, read, overlap = nodes.pop()
        end = depth[low] if high - low == 1 else int(common[low + 1 : high].min())
        part = paths[leaves[low]][read:end]
        if len(part):
            found = np.concatenate([holders[first[g] : first[g + 1]] for g in part])
            overlap = overlap + np.bincount(found, minlength=len(sets))
        rest = np.minimum(depth[low:high].max() - end, size - overlap)
        able = (100 + percent) * (overlap + rest) >= percent * (size + leaf_size[low:high].min())
        if high - low == 1:
            leaf = leaves[low]
            able[leaf] = False
            if two_blocks:
                able &= side != side[leaf]
            partners = np.flatnonzero(able)
            links[leaf] = copies[partners].sum()
            for other in {root(i) for i in partners}:
                parent[other] = root(leaf)
        elif able.any():
            cuts = [low, *(low + 1 + np.flatnonzero(common[low + 1 : high] == end)), high]
            nodes += [(a, b, end, overlap) for a, b in zip(cuts, cuts[1:], strict=False)]
    return links, np.array([root(i) for i in range(len(sets))])


def _tree_of_group(group: pa.Table, percent: int) -> pa.Table:
    ids = group["doc_id"].to_numpy()
    grams = group["grams"].combine_chunks()
    flat, at = grams.values.to_numpy(), grams.offsets.to_numpy()
    sets = [flat[a:b] for a, b in zip(at, at[1:], strict=False)]
    links, top = tree_links(sets, group["side"].to_numpy(), group["copies"].to_numpy(), percent)
    return pa.table({"a": ids, "b": ids[top], "links": links})


def ngram_links(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles`` (size
    of the set), ``component_id`` (smallest ``doc_id`` that links reach) and
    ``n_links`` (other texts linked with directly).  A text with fewer words is
    one shingle.  A null or blank text has an empty set and links with nothing;
    its ``component_id`` is its own ``doc_id``.  Rows that repeat a ``doc_id``
    count as one document.  Other columns of ``docs`` are ignored.
    """
    texts = docs.select("doc_id", "text")
    kind = "doc_id long, n_shingles long, digest binary, head array<long>"
    sets = cut_lineage(texts.mapInArrow(lambda b: _summaries(b, words, percent), kind))
    classes = cut_lineage(
        sets.where("digest is not null and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("class_id"), F.countDistinct("doc_id").alias("copies"), F.first("n_shingles").alias("n"))
    )
    members = sets.where("doc_id is not null").select("doc_id", "digest").join(classes.select("digest", "class_id"), "digest")
    extra = cut_lineage(members.where("doc_id != class_id").select("doc_id").distinct())

    grams = join_ids(sets.select("doc_id", "n_shingles", "head"), extra, "doc_id", "left_anti").select(
        "doc_id", F.col("n_shingles").alias("n"), F.explode("head").alias("gram")
    )
    counts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    least = F.ceil(F.ceil(F.col("n") * percent / 100) / EXTRA)
    of_set = Window.partitionBy("doc_id")
    shared = (
        grams.join(counts, "gram")
        .withColumn("place", F.row_number().over(of_set.orderBy("held", "gram")))
        .withColumn("found", F.count(F.lit(1)).over(of_set))
        .where((F.col("found") >= least) & (F.col("place") <= F.col("found") - least + 1))
    )
    size_class = F.floor(F.log(F.col("n").cast("double")) / math.log(100 / percent)).cast("int") if percent < 100 else F.col("n").cast("int")
    keyed = cut_lineage(shared.select("doc_id", "gram", F.explode(F.array(size_class, size_class + 1)).alias("size_class")))
    stars = keyed.groupBy("gram", "size_class").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("held")).where("held > 1")
    near = components(keyed.join(stars, ["gram", "size_class"]).select(F.col("doc_id").alias("a"), "b").distinct())

    sizes = classes.groupBy("class_id").agg(F.sum("copies").alias("copies"), F.max("n").alias("n"))
    near = near.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")).join(
        sizes.withColumnRenamed("class_id", "doc_id"), "doc_id"
    )
    blocks = near.groupBy("cluster").agg(F.ceil(F.sum("n") / TREE_NGRAMS).alias("blocks"))
    near = cut_lineage(near.join(blocks, "cluster").select("doc_id", "cluster", "copies", "blocks"))
    full = join_ids(texts, near, "doc_id").mapInArrow(
        lambda b: _full_sets(b, words), "doc_id long, cluster long, copies long, blocks long, grams array<long>"
    )
    side = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    paired = full.withColumn("side", side).withColumn("other", other)
    paired = paired.withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other"))
    linked = cut_lineage(
        paired.groupBy("cluster", "low", "high").applyInArrow(lambda g: _tree_of_group(g, percent), "a long, b long, links long")
    )
    joined = components(linked.select("a", "b"))
    per_class = linked.groupBy(F.col("a").alias("class_id")).agg(F.sum("links").alias("links"))
    found = (
        classes.join(joined.withColumnRenamed("node", "class_id"), "class_id", "left")
        .join(per_class, "class_id", "left")
        .select(
            "digest",
            F.coalesce("component", "class_id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return sets.select("doc_id", "n_shingles", "digest").join(found, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the texts that link, directly or not, with one of a smaller ``doc_id``."""
    later = cut_lineage(ngram_links(docs, words, percent).where("component_id != doc_id").select("doc_id").distinct())
    return join_ids(docs, later, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return ngram_links(spark.read.parquet(f"{sf_dir}/documents.parquet"))
