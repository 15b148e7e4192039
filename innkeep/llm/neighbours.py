"""Approximate nearest neighbours through pruned directed graphs, one for each shard of the vectors.

Distinct vectors are dealt into shards of bounded size.  In each shard, greedy
searches from a fixed start propose neighbours for every vector, and relaxed
pruning keeps those that lead in different directions: a neighbour goes if one
already kept is nearer to it by the factor ``ALPHA``.  Queries walk each shard's
graph with a beam, and the best of all shards are kept.  Equal vectors are one
node of a graph, so that copies can't fill a vector's few edges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.session import cut_lineage

SHARD, DEGREE, ALPHA = 4096, 28, 1.2
# Open nodes of a walk that looks for neighbours to link with, and of one that answers a query.
BUILD_BEAM, BEAM = 40, 96
# Queries that search a shard in one task.
QUERIES = 20_000


def beam_search(points: np.ndarray, graph: np.ndarray, starts: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes nearest to each query that a greedy walk with ``beam`` open nodes finds, and their squared distances."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    ids = np.full((n, beam), -1, np.int64)
    away = np.full((n, beam), np.inf, np.float32)
    done = np.ones((n, beam), bool)
    seen = np.zeros((n, len(points) + 1), bool)
    seen[:, -1] = True
    near = np.broadcast_to(starts[:beam], (n, min(beam, len(starts))))
    while True:
        fresh = ~seen[rows, near]
        seen[rows, near] = True
        distance = np.where(fresh, ((points[near] - queries[:, None]) ** 2).sum(2), np.inf).astype(np.float32)
        ids, away, done = np.hstack([ids, near]), np.hstack([away, distance]), np.hstack([done, ~fresh])
        order = np.argsort(away, axis=1, kind="stable")[:, :beam]
        ids, away, done = ids[rows, order], away[rows, order], done[rows, order]
        if done.all():
            return ids, away
        following = np.argmin(done, axis=1)  # the nearest node whose neighbours weren't read yet
        near = np.where(done.all(1)[:, None], -1, graph[ids[rows[:, 0], following]])
        done[rows[:, 0], following] = True


def pruned(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, alpha: float, degree: int) -> np.ndarray:
    """Up to ``degree`` of each node's candidates (-1: none), nearest first, none of them behind another."""
    out = np.full((len(nodes), degree), -1, np.int64)
    for k in range(0, len(nodes), 256):
        node, near = nodes[k : k + 256], np.sort(candidates[k : k + 256], axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[near == node[:, None]] = -1
        away = np.where(near < 0, np.inf, ((points[near] - points[node][:, None]) ** 2).sum(2))
        order = np.argsort(away, axis=1, kind="stable")
        near, away = np.take_along_axis(near, order, 1), np.take_along_axis(away, order, 1)
        vectors = points[near]
        norm = (vectors**2).sum(2)
        between = norm[:, :, None] + norm[:, None] - 2 * vectors @ vectors.transpose(0, 2, 1)
        alive, rows = np.isfinite(away), np.arange(len(node))
        for place in range(degree):
            if not alive.any():
                break
            best = np.argmax(alive, axis=1)
            some = alive[rows, best]
            out[k + rows[some], place] = near[rows, best][some]
            alive &= alpha**2 * between[rows, best] > away
            alive[rows, best] = False
    return out


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM, alpha: float = ALPHA) -> tuple[np.ndarray, np.ndarray]:
    """Edges of each point (-1: none) and the points where searches start."""
    n, rng = len(points), np.random.default_rng(11)
    nodes = np.arange(n)
    centre = np.argmin(((points - points.mean(0)) ** 2).sum(1))
    starts = np.unique(np.append(rng.integers(0, n, 8), centre))
    graph = rng.integers(0, n, (n, degree))
    for relaxed in (1.0, alpha):
        found, _ = beam_search(points, graph, starts, points, beam)
        graph = pruned(points, nodes, np.hstack([found, graph]), relaxed, degree)
        source, target = np.repeat(nodes, degree), graph.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((((points[source] - points[target]) ** 2).sum(1), target))
        source, target = source[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        back = np.full((n, 2 * degree), -1, np.int64)  # the nearest of the edges that lead here
        back[target[place < 2 * degree], place[place < 2 * degree]] = source[place < 2 * degree]
        graph = pruned(points, nodes, np.hstack([graph, back]), relaxed, degree)
    return graph, starts


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _index(group: pa.Table) -> pa.Table:
    points = _matrix(group["vector"]).astype(np.float32)
    graph, starts = build_graph(points)
    start = np.isin(np.arange(len(points)), starts)
    node = pa.array(np.arange(len(points)))
    return pa.table({"shard": group["shard"], "node": node, "vector": group["vector"], "ids": group["ids"], "edges": pa.array(list(graph)), "start": start})


def _search(nodes: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    if not len(nodes) or not len(queries):
        return pa.table({c: pa.array([], t) for c, t in kinds.items()})
    nodes = nodes.sort_by("node")
    exact, asked = _matrix(nodes["vector"]).astype(np.float64), _matrix(queries["vector"]).astype(np.float64)
    graph, starts = _matrix(nodes["edges"]), np.flatnonzero(nodes["start"].to_numpy(zero_copy_only=False))
    ids, names, out = nodes["ids"].to_pylist(), queries["query_id"].to_pylist(), []
    for part in range(0, len(asked), 1024):
        found, _ = beam_search(exact.astype(np.float32), graph, starts, asked[part : part + 1024].astype(np.float32), BEAM)
        for i, near in enumerate(found, part):
            near = near[near >= 0]
            score = np.sqrt(((exact[near] - asked[i]) ** 2).sum(1))
            best = sorted((s, v) for s, node in zip(score.tolist(), near.tolist(), strict=True) for v in ids[node] if v != names[i])[:k]
            out += [(names[i], v, s) for s, v in best]
    columns = list(zip(*out, strict=True)) or [[], [], []]
    return pa.table({c: pa.array(x, t) for (c, t), x in zip(kinds.items(), columns, strict=True)})


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """The graphs of all shards, one row for each distinct vector with the ``k + 1`` smallest ids that have it."""
    first = Window.partitionBy("vector").orderBy("vec_id")
    few = vectors.distinct().withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1)
    nodes = cut_lineage(few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    shards = nodes.count() // SHARD + 1
    # Vectors of different lengths have no distance, and so no shard in common.
    dealt = nodes.withColumn("shard", F.concat_ws("-", F.size("vector"), F.pmod(F.xxhash64("vector"), F.lit(shards))))
    kind = "shard string, node long, vector array<float>, ids array<long>, edges array<long>, start boolean"
    return cut_lineage(dealt.groupBy("shard").applyInArrow(_index, kind))


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors nearest to each query that the graphs lead to, by Euclidean distance.

    Both tables have ``vec_id`` and ``embedding`` (floats).  Returns ``query_id``,
    ``rank`` (from 1, ties to the smaller ``vec_id``), ``vec_id`` and ``score``
    (the distance, in double precision).  A row of the query's own ``vec_id`` is
    no result.  Vectors that are null, empty or zero, or hold null, infinite or
    NaN components, take no part, nor do rows without ``vec_id``.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    def usable(table: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<float>")
        table = table.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where("vec_id is not null and vector is not null")
        return table.where(~F.exists("vector", odd) & F.exists("vector", lambda x: x != 0))

    index = build_index(usable(embeddings), k)
    asked = cut_lineage(usable(queries).select(F.col("vec_id").alias("query_id"), "vector").distinct())
    blocks = asked.count() // QUERIES + 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    shards = index.select("shard", F.size("vector").alias("length")).distinct()
    sent = asked.join(F.broadcast(shards), F.size(asked["vector"]) == shards["length"]).select(
        F.col("shard").alias("in_shard"), F.col("block").alias("in_block"), "query_id", "vector"
    )
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = held.groupBy("shard", "block").cogroup(sent.groupBy("in_shard", "in_block")).applyInArrow(
        lambda nodes, some: _search(nodes, some, k), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Neighbours of every hundredth vector among the whole ``embeddings`` table."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"))
