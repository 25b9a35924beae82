"""Exact top-k search by inner product with one KD-tree per shard.

Vectors are dealt to shards.  Each shard builds a tree by median splits, with
a tight bounding box at every node, and answers queries best first: the box
with the highest possible score is opened next, and the search ends when no
box can beat the k-th best score so far.  Queries first visit one shard; the
k-th score found there travels with them to the other shards as a bound, so
most of those trees are cut early.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyspark.session import checkpoint_root

LOWEST = np.iinfo(np.int64).min


@dataclass(frozen=True)
class SearchSettings:
    """shard: vectors per tree; block: queries that visit a shard together; leaf: vectors in a tree's last boxes."""

    shard: int = 16_384
    block: int = 4_096
    leaf: int = 128


@dataclass
class Node:
    low: np.ndarray
    high: np.ndarray
    first_id: int
    rows: np.ndarray | None = None
    children: tuple["Node", "Node"] | None = None

    def best_score(self, query: np.ndarray) -> int:
        """The highest inner product that a vector inside the box can have."""
        return int(np.maximum(query * self.low, query * self.high).sum())


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf: int, rows: np.ndarray | None = None) -> Node:
    """Halves the rows at the median of the widest dimension until `leaf` rows are left; ties are split by rank."""
    rows = np.arange(len(ids)) if rows is None else rows
    own = vectors[rows]
    node = Node(own.min(axis=0), own.max(axis=0), int(ids[rows].min()))
    width = node.high - node.low
    if len(rows) <= leaf or not width.any():
        node.rows = rows[np.argsort(ids[rows], kind="stable")]
        return node
    axis = int(np.argmax(width))
    order = rows[np.lexsort((ids[rows], own[:, axis]))]
    half = len(order) // 2
    node.children = (build_tree(ids, vectors, leaf, order[:half]), build_tree(ids, vectors, leaf, order[half:]))
    return node


def search(tree: Node, ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, own_id: int, k: int,
           bound: int = LOWEST) -> list[tuple[int, int]]:
    """The k best (score, -id) among the tree's vectors whose score is at least `bound`, without the query's own row."""
    best: list[tuple[int, int]] = []
    queue = [(-tree.best_score(query), tree.first_id, 0, tree)]
    made = 0
    while queue:
        score, first_id, _, node = heapq.heappop(queue)
        if -score < bound or len(best) == k and (-score, -first_id) <= best[0]:
            if -score < (max(bound, best[0][0]) if len(best) == k else bound):
                break
            continue
        if node.children:
            for child in node.children:
                made += 1
                heapq.heappush(queue, (-child.best_score(query), child.first_id, made, child))
            continue
        scores = vectors[node.rows] @ query
        least = max(bound, best[0][0]) if len(best) == k else bound
        there = np.flatnonzero((scores >= least) & (ids[node.rows] != own_id))
        for i in there[np.lexsort((ids[node.rows][there], -scores[there]))[:k]]:
            entry = (int(scores[i]), -int(ids[node.rows[i]]))
            if len(best) < k:
                heapq.heappush(best, entry)
            elif entry > best[0]:
                heapq.heapreplace(best, entry)
    return best


def top_k(vectors: DataFrame, queries: DataFrame, k: int, settings: SearchSettings = SearchSettings()) -> DataFrame:
    """For each row of `queries` the k highest inner products among the rows of `vectors`.

    Both have vec_id (long) and values (array of long).  Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller vec_id, and a query with fewer candidates gets
    them all.  A vector never answers a query of its own id.  Rows that are NULL, hold a
    NULL or have no values take no part, and vectors meet only queries of their own length.  Scores must fit
    into 64 bits.  Repeated rows of `vectors` are candidates of their own; repeated rows of `queries` are one
    query.  An id with different vectors is a query for each of them, and each has ranks from 1.

    A task holds one shard of vectors and one block of queries, whatever their totals.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    whole = "vec_id is not null and values is not null and size(values) > 0 and not exists(values, x -> x is null)"
    dealt = lambda number, of: F.pmod(F.xxhash64(*number), F.lit(of)).cast("int")
    vectors = vectors.where(whole).select("vec_id", "values", F.size("values").alias("length")).checkpoint()
    queries = queries.where(whole).select(F.col("vec_id").alias("query_id"), F.col("values").alias("query"),
                                          F.size("values").alias("length")).distinct().withColumn(
        "question", F.monotonically_increasing_id()).checkpoint()
    shards, blocks = (max(1, -(-n.count() // s)) for n, s in ((vectors, settings.shard), (queries, settings.block)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = vectors.withColumn("shard", dealt(["vec_id"], shards)).withColumn("block", every(blocks))
    asked = (queries.withColumn("block", dealt(["question"], blocks))
             .withColumn("home", dealt([F.lit("home"), "question"], shards)))
    first = _visit(held, asked.withColumn("shard", F.col("home")).withColumn("bound", F.lit(LOWEST)), k, settings).checkpoint()
    bounds = (first.groupBy("question").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("kth"))
              .where(F.col("n") >= k).select(F.col("question").alias("known"), "kth"))
    onward = (asked.join(bounds, F.col("question") == F.col("known"), "left")
              .select("question", "query_id", "query", "length", "block", "home", F.coalesce("kth", F.lit(LOWEST)).alias("bound"))
              .withColumn("shard", every(shards)).where("shard != home"))
    found = first.union(_visit(held, onward, k, settings))
    order = Window.partitionBy("question").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _visit(held: DataFrame, asked: DataFrame, k: int, settings: SearchSettings) -> DataFrame:
    """Each shard's answers to the queries sent to it."""
    def answer(shard: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int, int]] = []
        if len(shard) and len(block):
            ids, vectors = shard["vec_id"].to_numpy(), _matrix(shard["values"])
            tree = build_tree(ids, vectors, settings.leaf)
            asking = (block[c].to_pylist() for c in ("question", "query_id", "bound"))
            for question, own_id, bound, query in zip(*asking, _matrix(block["query"]), strict=True):
                found += [(question, own_id, -minus_id, score) for score, minus_id in search(tree, ids, vectors, query, own_id, k, bound)]
        columns = list(zip(*found, strict=True)) or [(), (), (), ()]
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("question", "query_id", "vec_id", "score"), columns, strict=True)})

    keys = ["length", "shard", "block"]
    return held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(answer, "question long, query_id long, vec_id long, score long")


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return np.concatenate([c.flatten().to_numpy() for c in lists.chunks]).reshape(len(lists), -1)
