"""Small helpers for operators that process Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows turned into Python objects at once, so that long texts don't pile up.
SLICE_ROWS = 256


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(texts: pa.Array) -> list[bytes]:
    """Each text's UTF-8 bytes; null gives no bytes."""
    return pc.fill_null(texts.cast(pa.large_binary()), b"").to_pylist()


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def text_key(text: Column) -> Column:
    """A 64-bit digest of a text, which tells apart rows that share an id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
