"""Data-quality audits of the raw event tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseflow.operators.events import LOG_KEY
from leaseflow.sources.schemas import EVENT_TABLES as _EVENT_TABLES


def event_quality_report(event_tables: dict[str, DataFrame], controllers: DataFrame) -> DataFrame:
    """Per raw event table: rows, distinct logs, repeats, missing senders and
    names, and rows from unknown controllers.

    Distinct logs are counted by grouping on (table, log key) first, which
    collapses repeated copies map-side before they are shuffled.
    """
    known = controllers.select("contract_address").distinct().withColumn("_known", F.lit(True))
    parts = []
    for name, df in event_tables.items():
        parts.append(
            df.select(
                F.lit(name).alias("source_table"),
                *LOG_KEY,
                "contract_address",
                F.col("evt_tx_from").isNull().alias("_null_wallet"),
                F.col("name").isNull().alias("_null_name"),
            )
        )
    raw = reduce(DataFrame.unionByName, parts)
    # The controller list has one row per deployed contract: broadcast.
    raw = raw.join(F.broadcast(known), "contract_address", "left")
    per_log = raw.groupBy("source_table", *LOG_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("_null_wallet"), 1)).alias("_nw"),
        F.count(F.when(F.col("_null_name"), 1)).alias("_nn"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("_unk"),
    )
    g = per_log.groupBy("source_table").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_logs"),
        F.sum("_nw").cast("long").alias("null_wallet_rows"),
        F.sum("_nn").cast("long").alias("null_name_rows"),
        F.sum("_unk").cast("long").alias("unknown_controller_rows"),
    )
    return g.select(
        "source_table",
        "rows",
        "distinct_logs",
        (F.col("rows") - F.col("distinct_logs")).alias("repeated_rows"),
        "null_wallet_rows",
        "null_name_rows",
        "unknown_controller_rows",
    )


def duplicate_log_audit(event_tables: dict[str, DataFrame]) -> DataFrame:
    """Logs stored more than once in a raw table, with whether all copies match.

    Rows are first grouped on every column, which folds identical copies into
    one counted row before any log is gathered; a log is identical when it
    has a single such variant.
    """
    parts = []
    for name, df in event_tables.items():
        variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_log = variants.groupBy(*LOG_KEY).agg(
            F.sum("_n").cast("long").alias("copies"),
            F.count(F.lit(1)).alias("_variants"),
        )
        parts.append(
            per_log.where(F.col("copies") > 1).select(
                F.lit(name).alias("source_table"),
                *LOG_KEY,
                "copies",
                (F.col("_variants") == 1).alias("identical"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# DuckDB SQL used by the tests to check these audits on the same tables.

def _quality_part(table: str) -> str:
    return f"""
    SELECT '{table}' AS source_table, CAST(COUNT(*) AS BIGINT) AS rows,
           CAST((SELECT COUNT(*) FROM (SELECT DISTINCT evt_tx_hash, evt_index FROM {table})) AS BIGINT)
               AS distinct_logs,
           CAST(COUNT(*) FILTER (WHERE evt_tx_from IS NULL) AS BIGINT) AS null_wallet_rows,
           CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_name_rows,
           CAST(COUNT(*) FILTER (WHERE contract_address NOT IN
                (SELECT contract_address FROM registrar_controllers)) AS BIGINT) AS unknown_controller_rows
    FROM {table}"""

EVENT_QUALITY_REPORT_SQL = (
    "SELECT source_table, rows, distinct_logs, rows - distinct_logs AS repeated_rows, "
    "null_wallet_rows, null_name_rows, unknown_controller_rows FROM ("
    + " UNION ALL ".join(_quality_part(t) for t in _EVENT_TABLES)
    + ")"
)

def _duplicates_part(table: str) -> str:
    cols = ", ".join(f.name for f in _EVENT_TABLES[table][0].fields)
    return f"""
    SELECT '{table}' AS source_table, evt_tx_hash, evt_index, CAST(SUM(n) AS BIGINT) AS copies,
           COUNT(*) = 1 AS identical
    FROM (SELECT {cols}, COUNT(*) AS n FROM {table} GROUP BY ALL)
    GROUP BY evt_tx_hash, evt_index HAVING SUM(n) > 1"""

DUPLICATE_LOG_AUDIT_SQL = " UNION ALL ".join(_duplicates_part(t) for t in _EVENT_TABLES)
