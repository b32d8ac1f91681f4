"""Token files: Parquet with one row of ids per document, in doc_id order.

Ids are dictionary-encoded lists, the other columns are delta-encoded. Row
groups are small enough to be skipped, and page indexes let a reader with a
filter on doc_id fetch only the pages it needs. Lengths and places can be read
without the ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from leaseflow.llm.batches import documents, slices, text_key
from leaseflow.llm.encoding import ENCODED_ROWS, encoder, tokenizer_file
from leaseflow.session import discard_at_exit, scratch_path


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    row_group_mb: int = 32,
    page_kb: int = 256,
    special_names: bool = False,
) -> None:
    """Encodes each document and writes the ids, in ascending order of doc_id.

    Reads ``doc_id`` and ``text``. ``end_id`` follows each document; a null or
    empty text is that id alone. Rows without a doc_id come first; repeated rows
    are all written. An empty table gives files without rows. The folder must not
    exist yet. With ``special_names``, the name of a special token in a text is that token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in slices(batches, ENCODED_ROWS):
            ids, ends = encoder(tokenizer, special_names)(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": pa.array(np.full(batch.num_rows, shard), pa.int32()),
                    "shard_start": pa.array(start + ends[:-1], pa.int64()),
                    "n_tokens": pa.array(np.diff(ends), pa.int64()),
                    "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                }
            )
            start += int(ends[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", text_key(F.col("text")))
    table = ordered.mapInArrow(run, f"doc_id {kind}, shard int, shard_start long, n_tokens long, ids array<int>")
    options = {
        "parquet.writer.version": "v2",
        "parquet.block.size": row_group_mb << 20,
        "parquet.page.size": page_kb << 10,
        "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#ids.list.element": "true",
        "compression": "lz4_raw",
    }
    table.write.options(**options).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Token files as doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before this one. Columns that
    aren't selected aren't read, and filters on doc_id skip row groups and pages.
    """
    table = spark.read.parquet(path)
    # One row per written file, so the running total is small.
    sizes = table.groupBy("shard").agg(F.max(F.col("shard_start") + F.col("n_tokens")).alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    start = (F.col("before") + F.col("shard_start")).alias("start")
    return table.join(F.broadcast(before), "shard").select("doc_id", start, "n_tokens", "ids")


@F.arrow_udf(LongType())
def ids_crc32(lists: pa.Array) -> pa.Array:
    """The CRC-32 of each list's ids as little-endian 32-bit integers."""
    ids, ends = lists.values.to_numpy().astype("<i4", copy=False), lists.offsets.to_numpy()
    return pa.array([crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.int64())


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes token files of the ``documents`` table and reads them back."""
    path = scratch_path(spark, "tokens")
    write_tokens(documents(spark, folder), path, tokenizer_file("byte_bpe_50k.json"), end_id=2, special_names=True)
    discard_at_exit(spark, path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
