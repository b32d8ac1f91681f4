"""Exact search for the vectors with the largest inner products.

Vectors are whole numbers. Each shard of the table becomes a ball tree in the task
that holds it: a node knows the centre c and radius r of its vectors, so that no
vector in it has a larger inner product with a query q than <q, c> + r |q|. A
group of queries visits the nodes in the order of that bound and leaves out those
that can't beat the worst score among its best k so far. That score is shared: a
first shard is searched before the others, and its k-th score travels with the query.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaseflow.llm.blocks import SHARD_ROWS, matrices, meet, row_key, whole_vectors
from leaseflow.session import write_scratch

LEAF_ROWS = 128
#: Queries that walk a tree together.
GROUP_ROWS = 64


@dataclass
class Ball:
    """A node of the tree; only leaves hold rows."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: tuple[Ball, ...] = ()


def ball_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """Splits vectors along the line between two that lie far apart."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    centre = own.mean(axis=0)
    far = np.square(own - centre).sum(axis=1)
    ball = Ball(centre, float(np.sqrt(far.max())), rows)
    if len(rows) > LEAF_ROWS and ball.radius > 0:
        one = own[far.argmax()]
        other = own[np.square(own - one).sum(axis=1).argmax()]
        order = np.argsort(own @ (other - one), kind="stable")
        ball.children = tuple(ball_tree(vectors, rows[x]) for x in np.array_split(order, 2))
    return ball


class Best:
    """The best k (score, id) pairs per query so far, ties to smaller ids."""

    def __init__(self, queries: int, k: int, floor: np.ndarray):
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)
        self.floor = floor.copy()

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.hstack([self.scores[queries], scores])
        ids = np.hstack([self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))])
        order = np.lexsort((ids, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, order, 1)
        self.ids[queries] = np.take_along_axis(ids, order, 1)
        self.floor[queries] = np.maximum(self.floor[queries], self.scores[queries, -1])


def search(tree: Ball, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, best: Best) -> None:
    """Adds a shard's vectors to each query's best ones; its own id takes no part."""
    norms = np.sqrt(np.square(queries).sum(axis=1))
    # Queries that point the same way walk together.
    order = np.lexsort((queries @ tree.centre, *(queries @ x.centre for x in tree.children)))
    for group in np.array_split(order, -(-len(order) // GROUP_ROWS)):
        heap, count = [(-np.inf, 0, tree)], 1
        while heap:
            ball = heapq.heappop(heap)[2]
            # The slack covers rounding in the bound; scores themselves are exact.
            bounds = (queries[group] @ ball.centre + ball.radius * norms[group]) * (1 + 1e-9) + 1
            open_to = group[bounds >= best.floor[group]]
            if not len(open_to):
                continue
            for child in ball.children:
                bound = (queries[open_to] @ child.centre + child.radius * norms[open_to]).max()
                heapq.heappush(heap, (-bound, count, child))
                count += 1
            if not ball.children:
                scores = queries[open_to] @ vectors[ball.rows].T
                scores[query_ids[open_to][:, None] == ids[ball.rows]] = -np.inf
                best.add(open_to, scores, ids[ball.rows])


def _walk(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """The best k vectors of a shard for each query of a block."""
    found = [(np.zeros(0, np.int64),) * 3]
    numbered = block.append_column("number", pa.array(np.arange(len(block))))
    for rows, own, asked, queries in matrices(shard, numbered):
        ids, query_ids = (table[name].to_numpy() for table, name in ((rows, "vec_id"), (asked, "query_id")))
        best = Best(len(queries), k, asked["floor"].to_numpy())
        search(ball_tree(own), own, ids, queries, query_ids, best)
        query, place = np.nonzero(np.isfinite(best.scores))
        found.append((asked["number"].to_numpy()[query], best.ids[query, place], best.scores[query, place].astype(np.int64)))
    number, ids, scores = map(np.concatenate, zip(*found))
    keys = {name: block[name].take(pa.array(number)) for name in ("query_id", "row")}
    return pa.table(keys | {"vec_id": pa.array(ids), "score": pa.array(scores)})


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = 4096) -> DataFrame:
    """Each query's k vectors with the highest inner products.

    Both tables have vec_id (long) and vector (whole numbers as double, of which
    products are exact below 2^53). Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id, and a query with fewer than k partners
    gets them all. A vector is no partner of its own id, nor of queries of another
    length. Each block of ``block_rows`` queries meets each shard of the vectors in a
    task. Rows equal in vec_id and vector take part once. Different vectors that
    share a vec_id all take part: each can be a partner, and each query has its own
    k rows.
    """
    vectors, queries = (
        write_scratch(df.select("vec_id", "vector", row_key("vec_id", "vector")).dropDuplicates(["vec_id", "row"]), purpose)
        for df, purpose in ((vectors, "vectors"), (queries, "queries"))
    )
    queries = queries.withColumnRenamed("vec_id", "query_id")
    schema, key = "query_id long, row long, vec_id long, score long", ["query_id", "row"]

    def found(part: DataFrame, asked: DataFrame) -> DataFrame:
        return meet(part, asked, lambda shard, block: _walk(shard, block, k), schema, block_rows)

    # The worst score among the best k of the first vectors is what all others have to beat.
    sample = F.pmod(F.col("row"), F.lit(max(1, vectors.count() // SHARD_ROWS))) == 0
    first = write_scratch(found(vectors.where(sample), queries.withColumn("floor", F.lit(float("-inf")))), "first-found")
    floors = first.groupBy(*key).agg(F.sort_array(F.collect_list("score"), asc=False).alias("scores"))
    floor = F.coalesce(F.try_element_at("scores", F.lit(k)).cast("double"), F.lit(float("-inf")))
    asked = queries.join(floors, key, "left").withColumn("floor", floor).drop("scores")
    best = Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id")
    every = first.unionByName(found(vectors.where(~sample), write_scratch(asked, "queries")))
    return every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth vector in ``embeddings``."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
