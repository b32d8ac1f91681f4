"""Vectors as whole numbers, and jobs in which queries meet all vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256
#: Vectors of one task.
SHARD_ROWS = 8192


def whole_vectors(embeddings: DataFrame, *others: str) -> DataFrame:
    """vec_id, ``others`` and vector, with each component x as floor(256 x).

    Vectors that are null, or hold a null or a number that isn't finite, go."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        "vec_id", *others, F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector")
    )


def row_key(*columns: str) -> Column:
    """Tells apart rows that share a vec_id."""
    return F.xxhash64(*columns).alias("row")


def meet(
    vectors: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str, block_rows: int = 4096
) -> DataFrame:
    """Applies ``search`` to each shard of the vectors and each block of the queries.

    Both are dealt by the digest in ``row``, so that a task holds about SHARD_ROWS
    vectors and ``block_rows`` queries, however many there are.
    """
    sizes = [max(1, -(-df.count() // rows)) for df, rows in ((vectors, SHARD_ROWS), (queries, block_rows))]
    own = lambda count: F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    shards = vectors.select("*", own(sizes[0]).alias("shard"), every(sizes[1]).alias("block"))
    blocks = queries.select("*", every(sizes[0]).alias("shard"), own(sizes[1]).alias("block"))
    return shards.groupBy("shard", "block").cogroup(blocks.groupBy("shard", "block")).applyInArrow(search, schema)


def matrices(shard: pa.Table, block: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, pa.Table, np.ndarray]]:
    """Vectors and queries with as many components, as tables and matrices."""
    for size in pc.list_value_length(block["vector"]).unique().to_pylist():
        pair = []
        for table in (shard, block):
            table = table.filter(pc.equal(pc.list_value_length(table["vector"]), size)).combine_chunks()
            flat = pc.list_flatten(table["vector"]).to_numpy() if len(table) else np.zeros(0)
            pair += [table, flat.reshape(len(table), size)]
        if len(pair[0]):
            yield tuple(pair)


def highest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]
