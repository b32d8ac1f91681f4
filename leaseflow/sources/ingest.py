"""Ingest jobs: validate raw inputs, quarantine bad rows, write clean tables.

Every job reads with a fixed schema and writes with ``mode("overwrite")`` to
a target the caller names, so running it again on the same input, or after
a stop, leaves the same table. Tables are partitioned by month so that later
time-bounded reads prune whole folders.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseflow.functions.columns import month_of
from leaseflow.operators.events import EVENT_COLUMNS, LOG_KEY, align_layout, dedupe_logs
from leaseflow.sources.schemas import EVENT_TABLES
from leaseflow.sources.tables import RegistryTables

QUARANTINE_COLUMNS = ["source_table", "reason", "evt_tx_hash", "evt_index", "contract_address"]


def _versions(controllers: DataFrame) -> DataFrame:
    return controllers.select("contract_address", "version").dropDuplicates(["contract_address"])


def validate_event_tables(tables: RegistryTables) -> tuple[DataFrame, DataFrame]:
    """Splits the raw logs into canonical good rows and quarantined bad rows.

    A row is bad when its contract is not a known controller, when that
    controller's version does not belong to the table, or when its expiry is
    no date or not after its block time. Good rows are mapped to the canonical layout;
    repeats are still present and are removed by the caller.
    """
    # One row per deployed controller: a handful of rows, broadcast.
    versions = F.broadcast(_versions(tables.controllers))
    checked = []
    for name, df in tables.event_tables().items():
        allowed = EVENT_TABLES[name][3]
        aligned = align_layout(df, name).join(versions, "contract_address", "left")
        term_ok = F.col("expires_at") > F.col("event_time")
        reason = (
            F.when(F.col("version").isNull(), F.lit("unknown_controller"))
            .when(~F.col("version").isin(*allowed), F.lit("version_mismatch"))
            .when(F.col("expires_at").isNull(), F.lit("unreadable_expiry"))
            .when(~F.coalesce(term_ok, F.lit(False)), F.lit("non_positive_term"))
        )
        checked.append(aligned.withColumn("source_table", F.lit(name)).withColumn("reason", reason))
    allrows = reduce(DataFrame.unionByName, checked)
    good = allrows.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)
    bad = allrows.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return good, bad


def registry_event_ingest(tables: RegistryTables, output_dir: str) -> DataFrame:
    """Writes the canonical event table and its quarantine below ``output_dir``.

    Returns the written event table read back (columns of the canonical log).
    """
    good, bad = validate_event_tables(tables)
    events_path = os.path.join(output_dir, "events")
    write_event_table(dedupe_logs(good), events_path)
    bad.dropDuplicates().write.mode("overwrite").parquet(os.path.join(output_dir, "quarantine"))
    return read_event_table(good.sparkSession, events_path)


def write_event_table(events: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes canonical logs by the UTC month of the event.

    A late log lands in the folder of its event time, never of its arrival.
    Files follow the data: months with few logs get one, large ones are split.
    """
    months = events.select(*EVENT_COLUMNS, F.date_format(month_of("event_time"), "yyyy-MM").alias("event_month"))
    months.hint("rebalance", "event_month").write.mode(mode).partitionBy("event_month").parquet(path)


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    """Reads a canonical event table written by the ingest or upsert jobs."""
    return spark.read.parquet(path).select(*EVENT_COLUMNS)


def upsert_event_log(batch: DataFrame, path: str) -> DataFrame:
    """Merges a batch of canonical logs into the event table at ``path``.

    Each log (evt_tx_hash, evt_index) is stored once; a log already present
    keeps its stored values, so re-applying a batch, or applying batches in
    another order, gives the same table. The log key alone decides, so a log that
    is sent again with another time is no new log.

    Only new logs are written; stored files stay as they are. Of the stored logs only
    the keys are read, and first reduced to those of the batch, so that a small
    batch never shuffles the table. Returns the merged table.
    """
    spark = batch.sparkSession
    new = batch.select(*EVENT_COLUMNS).dropDuplicates(LOG_KEY)
    known = read_event_table(spark, path).select(*LOG_KEY).join(new.select(*LOG_KEY), LOG_KEY, "left_semi")
    write_event_table(new.join(known, LOG_KEY, "left_anti"), path, "append")
    return read_event_table(spark, path)


PRICE_QUARANTINE_REASON = "unusable_price"


def price_ingest(prices: DataFrame, output_dir: str) -> DataFrame:
    """Writes a monthly price table for every token, and a quarantine.

    Exact repeated rows count once. Rows with a NULL or non-positive price are
    quarantined and not used. Returns the monthly table read back.
    """
    distinct = prices.dropDuplicates()
    usable = F.coalesce(F.col("price") > 0, F.lit(False))
    bad = distinct.where(~usable).withColumn("reason", F.lit(PRICE_QUARANTINE_REASON))
    monthly = (
        distinct.where(usable)
        .groupBy("blockchain", "contract_address", month_of("minute").alias("month"))
        .agg(
            F.min("symbol").alias("symbol"),
            F.count(F.lit(1)).cast("long").alias("price_rows"),
            F.avg("price").alias("avg_price_usd"),
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
        )
    )
    monthly_path = os.path.join(output_dir, "monthly_prices")
    bad.write.mode("overwrite").parquet(os.path.join(output_dir, "quarantine"))
    monthly.write.mode("overwrite").parquet(monthly_path)
    return prices.sparkSession.read.parquet(monthly_path)


def ledger_monthly(ledger: DataFrame) -> DataFrame:
    """Monthly totals per book and account with reversals kept visible."""
    amount = F.col("amount")
    zero_usd = F.lit(0).cast("decimal(38,8)")
    return ledger.groupBy(month_of("period").alias("month"), "ledger", "account").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.coalesce(F.round(F.sum(F.when(amount > 0, amount)), 8), zero_usd).cast("decimal(38,8)").alias(
            "positive_usd"
        ),
        F.coalesce(F.round(F.sum(F.when(amount < 0, amount)), 8), zero_usd).cast("decimal(38,8)").alias(
            "negative_usd"
        ),
        F.count(F.when(amount == 0, 1)).cast("long").alias("zero_lines"),
        F.round(F.sum("token_amount"), 8).cast("decimal(38,18)").alias("token_amount_sum"),
        F.count(F.when(F.col("token_amount").isNull(), 1)).cast("long").alias("null_token_lines"),
    )


def ledger_ingest(ledger: DataFrame, output_dir: str) -> DataFrame:
    """Writes the monthly ledger table and returns it read back."""
    path = os.path.join(output_dir, "ledger_monthly")
    ledger_monthly(ledger).write.mode("overwrite").parquet(path)
    return ledger.sparkSession.read.parquet(path)


# DuckDB SQL used by the tests to check these jobs' tables.

def _valid_part(table: str) -> str:
    _, key, kind, allowed = EVENT_TABLES[table]
    if table in ("registered_v4", "registered_v5"):
        base, premium = "baseCost", "COALESCE(premium, 0)"
    else:
        base, premium = "cost", "0"
    if kind == "renew":
        premium = "0"
    versions = ", ".join(str(v) for v in allowed)
    return f"""
    SELECT t.evt_tx_hash, t.evt_index, t.{key} AS name_id,
           make_timestamp(epoch_us(t.evt_block_time)) AS event_time,
           make_timestamp(CAST(t.expires AS BIGINT) * 1000000) AS expires_at,
           '{kind}' AS kind, c.version, t.evt_tx_from AS wallet,
           CAST(t.{base} AS DECIMAL(38,0)) AS base_wei, CAST({premium} AS DECIMAL(38,0)) AS premium_wei
    FROM {table} t JOIN registrar_controllers c ON t.contract_address = c.contract_address
    WHERE c.version IN ({versions}) AND CAST(t.expires AS BIGINT) > epoch(t.evt_block_time)"""


REGISTRY_EVENT_INGEST_SQL = (
    "SELECT DISTINCT ON (evt_tx_hash, evt_index) * FROM ("
    + " UNION ALL ".join(_valid_part(t) for t in EVENT_TABLES)
    + ")"
)

PRICE_INGEST_SQL = """
SELECT blockchain, contract_address, date_trunc('month', make_timestamp(epoch_us(minute))) AS month,
       MIN(symbol) AS symbol, CAST(COUNT(*) AS BIGINT) AS price_rows, AVG(price) AS avg_price_usd,
       make_timestamp(epoch_us(MIN(minute))) AS first_minute,
       make_timestamp(epoch_us(MAX(minute))) AS last_minute
FROM (SELECT DISTINCT * FROM token_prices) WHERE price > 0
GROUP BY 1, 2, 3
"""

LEDGER_INGEST_SQL = """
SELECT date_trunc('month', make_timestamp(epoch_us(period))) AS month, ledger, account,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COALESCE(SUM(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(38,8)) AS positive_usd,
       CAST(COALESCE(SUM(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(38,8)) AS negative_usd,
       CAST(COUNT(*) FILTER (WHERE amount = 0) AS BIGINT) AS zero_lines,
       CAST(ROUND(SUM(token_amount), 8) AS DECIMAL(38,18)) AS token_amount_sum,
       CAST(COUNT(*) FILTER (WHERE token_amount IS NULL) AS BIGINT) AS null_token_lines
FROM ledger_entries GROUP BY 1, 2, 3
"""
