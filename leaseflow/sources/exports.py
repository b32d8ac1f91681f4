"""Result envelopes: a metric result saved as one JSON document.

An envelope holds ``result.metadata.column_names`` (the column order),
``result.metadata.row_count`` and ``result.rows`` (one object per row keyed
by column name). Timestamps are written as ``yyyy-MM-dd HH:mm:ss.SSS UTC``.

Envelopes are meant for metric results, which have one row per month and
label, and a result is one envelope. A caller with a larger table can ask for
several envelopes of a given number of rows; the reader accepts both alike.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from leaseflow.session import write_scratch

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
TIME_SUFFIX = " UTC"


def _to_text(df: DataFrame) -> DataFrame:
    """Formats timestamps as exported text; other values keep their JSON type."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.concat(F.date_format(c, TIME_FORMAT), F.lit(TIME_SUFFIX))
        elif isinstance(f.dataType, T.DecimalType):
            c = c.cast("string")
        elif isinstance(f.dataType, T.BinaryType):
            c = F.hex(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _envelopes(rows: DataFrame, names: list[str], query_id: int, total: F.Column, keys: list[str]) -> DataFrame:
    """Gathers ``rows`` into one envelope per distinct value of ``keys``."""
    return (
        rows.groupBy(*keys)
        .agg(
            F.collect_list(F.struct(*[F.col(f"`{n}`") for n in names])).alias("rows"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .select(
            *keys,
            F.lit(query_id).cast("long").alias("query_id"),
            F.lit("QUERY_STATE_COMPLETED").alias("state"),
            F.lit(True).alias("is_execution_finished"),
            F.struct(
                F.struct(
                    F.array(*[F.lit(n) for n in names]).alias("column_names"),
                    F.col("row_count").alias("row_count"),
                    total.alias("total_row_count"),
                ).alias("metadata"),
                F.col("rows").alias("rows"),
            ).alias("result"),
        )
    )


def _row_numbers(rows: DataFrame) -> DataFrame:
    """Adds ``_row``, a distinct number 0..n-1 per row, without a global sort.

    Each row's position inside its partition comes from
    ``monotonically_increasing_id``; the partitions' row counts (one row per
    partition) give each partition its starting offset.
    """
    tagged = rows.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per input partition, so this window is small whatever the data.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_part").select(
        *[F.col(f"`{n}`") for n in rows.columns], (F.col("_offset") + local).alias("_row")
    )


def write_result_envelope(
    df: DataFrame, path: str, query_id: int = 0, rows_per_envelope: int | None = None
) -> int:
    """Writes ``df`` as JSON envelopes below the folder ``path`` and returns
    the number of envelopes written.

    A result is one envelope, gathered by one aggregate and written by one
    task. With ``rows_per_envelope`` it is numbered and cut into ``ceil(rows / rows_per_envelope)`` shares of at most
    ``rows_per_envelope`` rows, whatever its key distribution, and each share
    is written as its own envelope in its own ``envelope=<k>`` folder;
    ``row_count`` is then the share's rows and ``total_row_count`` the
    result's.
    """
    names = df.columns
    rows = _to_text(df)
    if rows_per_envelope is None:
        env = _envelopes(rows, names, query_id, F.col("row_count"), [])
        env.coalesce(1).write.mode("overwrite").options(ignoreNullFields="false").json(path)
        return 1
    # Numbers come from two passes over the rows, so these are written first.
    numbered = _row_numbers(write_scratch(rows, "numbered-rows")).persist()
    try:
        total = numbered.count()
        dealt = numbered.withColumn("envelope", F.floor(F.col("_row") / F.lit(rows_per_envelope)).cast("long"))
        env = _envelopes(dealt, names, query_id, F.lit(total).cast("long"), ["envelope"])
        env.write.mode("overwrite").partitionBy("envelope").options(ignoreNullFields="false").json(path)
        return math.ceil(total / rows_per_envelope)
    finally:
        numbered.unpersist()


def _envelope_schema(row_schema: T.StructType) -> T.StructType:
    text_rows = T.StructType([T.StructField(f.name, T.StringType()) for f in row_schema.fields])
    return T.StructType(
        [
            T.StructField("query_id", T.LongType()),
            T.StructField("state", T.StringType()),
            T.StructField(
                "result",
                T.StructType(
                    [
                        T.StructField(
                            "metadata",
                            T.StructType(
                                [
                                    T.StructField("column_names", T.ArrayType(T.StringType())),
                                    T.StructField("row_count", T.LongType()),
                                ]
                            ),
                        ),
                        T.StructField("rows", T.ArrayType(text_rows)),
                    ]
                ),
            ),
        ]
    )


def _parse(col: F.Column, dtype: T.DataType) -> F.Column:
    """Parses exported text into ``dtype``: quoted numbers, whole doubles used
    for counts, and month text with a UTC suffix are all accepted."""
    if isinstance(dtype, T.TimestampType):
        text = F.regexp_replace(col, r"\s*UTC$", "")
        return F.coalesce(
            F.to_timestamp(text, TIME_FORMAT),
            F.to_timestamp(text, "yyyy-MM-dd HH:mm:ss"),
            F.to_timestamp(text),
        )
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return col.cast("decimal(38,10)").cast(dtype)
    if isinstance(dtype, T.BinaryType):
        return F.unhex(col)
    return col.cast(dtype)


def read_result_envelopes(spark: SparkSession, paths: str | list[str], row_schema: T.StructType) -> DataFrame:
    """Loads one or many envelopes as a typed table.

    Row objects may have their keys in any order and their values quoted or
    not; each value is parsed into the type of ``row_schema``. Columns come
    out in the order of the envelopes' ``column_names`` (names not in
    ``row_schema`` are ignored).
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.schema(_envelope_schema(row_schema)).option("multiLine", "true").json(paths)
    order = raw.select(F.col("result.metadata.column_names").alias("c")).where(F.col("c").isNotNull()).first()
    names = [n for n in (order.c if order else []) if n in row_schema.fieldNames()]
    names += [n for n in row_schema.fieldNames() if n not in names]
    rows = raw.select(F.inline("result.rows"))
    types = {f.name: f.dataType for f in row_schema.fields}
    return rows.select(*[_parse(F.col(f"`{n}`"), types[n]).alias(n) for n in names])


def envelope_round_trip(df: DataFrame, folder: str) -> DataFrame:
    """Writes ``df`` as an envelope under ``folder`` and reads it back."""
    path = f"{folder}/{uuid.uuid4().hex}"
    write_result_envelope(df, path)
    return read_result_envelopes(df.sparkSession, path, df.schema)
