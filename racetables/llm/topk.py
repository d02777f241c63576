"""Exact search for the largest inner products with integer vectors.

Vectors are dealt over shards.  Each shard builds a ball tree and takes queries in blocks: the
node whose bound (inner product with its centre plus the query's length times its radius) is
larger comes first, and a node goes unread when no query's bound reaches that query's current
k-th score.  A query begins in one shard; the k-th score that it finds there goes with it to all
other shards, which can so leave out most of their trees from the start.

Results in special cases: vectors that are null, or hold null or non-finite components, take no
part; vectors are compared with vectors of their own length only; equal scores go to the smaller
id; a query with fewer than k candidates gets them all; rows that repeat a query's id ask once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racetables.llm.common import on_workers, stored, work_dir

SHARD_ROWS = 50_000
QUERY_BLOCK = 20_000
LEAF_ROWS = 256
_LOWEST = -(2**63)


def as_integers(vector: Column, scale: int) -> Column:
    """floor(scale * x) for each component; null if one isn't a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


class BallTree:
    """Nodes split at the median distance between two far points."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.nodes = []  # centre, radius, rows of a leaf or None, children
        self._grow(np.arange(len(vectors)))

    def _grow(self, rows: np.ndarray) -> int:
        own = self.vectors[rows].astype(np.float64)
        centre = own.mean(0)
        apart = np.linalg.norm(own - centre, axis=1)
        at = len(self.nodes)
        self.nodes.append((centre, apart.max() * (1 + 1e-9) + 1e-6, rows if len(rows) <= LEAF_ROWS else None, []))
        if len(rows) > LEAF_ROWS:
            one = own[apart.argmax()]
            other = own[np.linalg.norm(own - one, axis=1).argmax()]
            order = np.argsort(own @ (other - one), kind="stable")
            half = len(rows) // 2
            self.nodes[at][3].extend([self._grow(rows[order[:half]]), self._grow(rows[order[half:]])])
        return at


def search(tree: BallTree, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, k: int) -> list[list[tuple[int, int]]]:
    """For each query up to k pairs (-score, id), best first; scores under its floor may be missing."""
    best: list[list[tuple[int, int]]] = [[] for _ in query_ids]
    bar = floors.astype(np.float64)
    real, length = queries.astype(np.float64), np.linalg.norm(queries.astype(np.float64), axis=1)
    most = float(np.abs(real).max(initial=0)) * float(np.abs(tree.vectors).max(initial=0)) * max(1, queries.shape[1])
    exact = (lambda q, v: (real[q] @ tree.vectors[v].T.astype(np.float64)).astype(np.int64)) if most < 2**52 else (lambda q, v: queries[q] @ tree.vectors[v].T)

    def bounds(node: int, asking: np.ndarray) -> np.ndarray:
        centre, radius = tree.nodes[node][:2]
        reach = real[asking] @ centre + length[asking] * radius
        return reach + np.abs(reach) * 1e-9 + 1e-3

    def visit(node: int, asking: np.ndarray) -> None:
        asking = asking[bounds(node, asking) >= bar[asking]]
        if not len(asking):
            return
        rows, children = tree.nodes[node][2:]
        if rows is None:
            for child in sorted(children, key=lambda c: -(bounds(c, asking) - bar[asking]).max()):
                visit(child, asking)
            return
        scores = exact(asking, rows)
        own = ids[rows]
        for q, row in zip(asking, scores):
            fit = np.nonzero((row >= bar[q]) & (own != query_ids[q]))[0]
            if not len(fit):
                continue
            fit = fit[np.lexsort((own[fit], -row[fit]))[:k]]
            best[q] = sorted(best[q] + list(zip((-row[fit]).tolist(), own[fit].tolist())))[:k]
            if len(best[q]) == k:
                bar[q] = max(bar[q], -best[q][-1][0])

    if len(ids):
        visit(0, np.arange(len(query_ids)))
    return best


def _matrix(table: pa.Table) -> np.ndarray:
    values = pa.chunked_array([c.flatten() for c in table.column("vector").chunks], pa.int64()).to_numpy()
    return values.reshape(table.num_rows, -1)


def _search_shard(k: int):
    def run(rows: pa.Table, asking: pa.Table) -> pa.Table:
        out = []
        if rows.num_rows and asking.num_rows:
            query_ids = asking.column("id").to_numpy()
            found = search(BallTree(_matrix(rows)), rows.column("id").to_numpy(), _matrix(asking), query_ids, asking.column("least").to_numpy(), k)
            out = [(int(q), i, -s) for q, best in zip(query_ids, found) for s, i in best]
        return pa.table({c: pa.array([r[n] for r in out], pa.int64()) for n, c in enumerate(("query_id", "id", "score"))})
    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    pairs = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "id"))), 1, k)
    return found.groupBy("query_id").agg(pairs.alias("best"))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """(query_id, rank, ``id_col``, score): each query's k rows of ``vectors`` with the largest
    inner product, but for the row of its own id.  Components are integers."""
    folder = work_dir(vectors.sparkSession, "topk")

    def plain(df: DataFrame) -> DataFrame:
        named = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
        whole = named.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
        return whole.withColumn("size", F.size("vector"))

    held = stored(plain(on_workers(vectors)), f"{folder}/vectors")
    asked = stored(plain(queries).dropDuplicates(["id"]), f"{folder}/queries")
    shards, blocks = max(1, -(-held.count() // SHARD_ROWS)), max(1, -(-asked.count() // QUERY_BLOCK))
    shard, block = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
    held = held.withColumn("shard", shard).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("home", shard).withColumn("block", block)
    key = ["size", "shard", "block"]

    def run(asking: DataFrame) -> DataFrame:
        return held.groupBy(*key).cogroup(asking.groupBy(*key)).applyInArrow(_search_shard(k), "query_id long, id long, score long")

    first = stored(run(asked.withColumn("shard", F.col("home")).withColumn("least", F.lit(_LOWEST))), f"{folder}/first")
    if shards > 1:
        reached = _best(first, k).where(F.size("best") == k).select(F.col("query_id").alias("id"), (-F.element_at("best", -1)["s"]).alias("least"))
        others = asked.join(reached, "id", "left").fillna(_LOWEST, ["least"]).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        first = first.unionByName(run(others.where("shard <> home")))
    ranked = _best(first, k).select("query_id", F.posexplode("best").alias("at", "pair"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), F.col("pair.id").alias(id_col), (-F.col("pair.s")).alias("score"))
