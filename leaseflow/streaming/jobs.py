"""Structured Streaming versions of the incremental metrics.

The raw tables are read as file streams. Logs arrive late and repeated, and no
late data may be dropped, so no watermark is used. Each micro-batch publishes the whole
current result as a new version below ``result``.

Counts and sums keep the logs seen so far in the stream's checkpoint. First
times and lease intervals don't change when a log is repeated, so they need
no stream state: new rows are merged into a table of one row per wallet or
lease. That table lies in parts for growing runs of micro-batches, so that each row is
written again only a few times. A part whose write was stopped isn't read, and its
micro-batch runs again.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaseflow import config
from leaseflow.functions.columns import action_category, add_days, lit_ts, month_of, round_decimal_to_double
from leaseflow.operators.events import LOG_KEY, align_layout, in_window
from leaseflow.operators.lifecycle import LIFECYCLE_CTE, active_names_per_month, cumulative
from leaseflow.sources import schemas
from leaseflow.sources.tables import read_table
from leaseflow.sources.versions import folders, publish, published
from leaseflow.session import prepare

EVENT_TABLE_NAMES = tuple(schemas.EVENT_TABLES)


def stream_table(spark: SparkSession, data_dir: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over one input table, in stored order.

    The table may be one Parquet file or a folder of them; a glob matching
    ``<table>.parquet`` covers both, and new files that land under it are
    picked up by later micro-batches. A micro-batch takes all new files, or
    ``files_per_trigger`` at most.
    """
    pattern = os.path.join(data_dir, f"{table}.parque[t]")
    stream = spark.readStream.schema(schemas.schema_of(table))
    if files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(pattern)


def stream_raw_events(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """All raw logs of the five event tables as one stream, repeats kept."""
    controllers = read_table(
        spark, os.path.join(data_dir, "registrar_controllers.parquet"), "registrar_controllers"
    )
    versions = controllers.select("contract_address", "version").dropDuplicates(["contract_address"])
    parts = [align_layout(stream_table(spark, data_dir, t, files_per_trigger), t) for t in EVENT_TABLE_NAMES]
    raw = reduce(DataFrame.unionByName, parts)
    # The controller table is a handful of static rows: a broadcast
    # stream-static join.
    return raw.join(F.broadcast(versions), "contract_address", "left").drop("contract_address")


def _run(stream: DataFrame, out_dir: str, mode: str, write_batch: Callable[[DataFrame, int], None]) -> None:
    """Runs a stream until all available input is read."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result table as of the last finished micro-batch."""
    return published(spark, os.path.join(out_dir, "result"))


def _run_totals(totals: DataFrame, out_dir: str, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Keeps a small table of totals current; each micro-batch publishes all of it."""
    _run(totals, out_dir, "complete", lambda batch, _: publish(finish(batch), os.path.join(out_dir, "result")))
    return current_result(totals.sparkSession, out_dir)


def _parts(spark: SparkSession, folder: str, before: int | None = None) -> list[tuple[int, int, str]]:
    """First batch, last batch and path of the parts that hold all merged rows, the
    newest first; with ``before``, only those of earlier micro-batches."""
    found = [(*map(int, name.split("=")[1].split("-")[:2]), os.path.join(folder, name)) for name in folders(spark, f"{folder}/batches=*")]
    chain: list[tuple[int, int, str]] = []
    for part in sorted(found, key=lambda part: (-part[1], part[0])):
        if part[1] < (chain[-1][0] if chain else before if before is not None else part[1] + 1):
            chain.append(part)
    return chain


def _merge_batch(batch: DataFrame, batch_id: int, folder: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Adds a micro-batch to the merged rows, together with earlier parts that cover no
    more micro-batches than it then does."""
    spark, first, rows = batch.sparkSession, batch_id, batch
    if any(last == batch_id for _, last, _ in _parts(spark, folder)):
        return  # it was written before the stream was stopped
    for start, end, path in _parts(spark, folder, batch_id):
        if end - start > batch_id - first:
            break
        first, rows = start, rows.unionByName(spark.read.parquet(path))
    merge(rows).write.parquet(os.path.join(folder, f"batches={first}-{batch_id}-{uuid.uuid4().hex[:8]}"))


def _merged(spark: SparkSession, out_dir: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All merged rows so far."""
    paths = [path for _, _, path in _parts(spark, os.path.join(out_dir, "merged"))]
    rows = spark.read.parquet(*paths)
    return merge(rows) if len(paths) > 1 else rows


def _run_merged(
    rows: DataFrame,
    out_dir: str,
    merge: Callable[[DataFrame], DataFrame],
    finish: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Keeps a large table of merged rows current, and the result made from it.

    ``merge`` reduces rows to fewer rows of the same columns, and may be applied
    again to its own output with new rows.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _merge_batch(batch, batch_id, os.path.join(out_dir, "merged"), merge)
        publish(finish(_merged(batch.sparkSession, out_dir, merge)), os.path.join(out_dir, "result"))

    _run(rows, out_dir, "append", write_batch)
    return current_result(rows.sparkSession, out_dir)


def _ensure_state_store(spark: SparkSession) -> None:
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


# Action counts ------------------------------------------------------------


def streaming_actions_per_month(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Monthly action counts kept current as logs stream in."""
    prepare(spark)
    _ensure_state_store(spark)
    ev = stream_raw_events(spark, data_dir).dropDuplicates(LOG_KEY)
    agg = ev.groupBy(
        month_of("event_time").alias("month"),
        action_category("kind", "premium_wei").alias("category"),
    ).agg(F.count(F.lit(1)).cast("long").alias("actions"))
    return _run_totals(agg, out_dir, lambda totals: totals)


# First-time wallets -------------------------------------------------------


def streaming_new_wallets_per_month(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """First-time wallets per month kept current as logs stream in.

    Each wallet's earliest event time is kept; a late earlier event moves the
    wallet to its month. Repeated logs cannot change a minimum.
    """
    prepare(spark)
    rows = stream_raw_events(spark, data_dir).where(F.col("wallet").isNotNull()).select("wallet", "event_time")

    def earliest(times: DataFrame) -> DataFrame:
        return times.groupBy("wallet").agg(F.min("event_time").alias("event_time"))

    def monthly(wallets: DataFrame) -> DataFrame:
        months = wallets.groupBy(month_of("event_time").alias("month")).agg(F.count(F.lit(1)).alias("new_wallets"))
        return cumulative(months, "new_wallets", "month", "cumulative_wallets")

    return _run_merged(rows, out_dir, earliest, monthly)


# Token revenue ------------------------------------------------------------


def streaming_token_revenue_per_month(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Exact monthly wei kept current as payment logs and curated rows stream in."""
    prepare(spark)
    _ensure_state_store(spark)
    start, end, version = config.CORRECTION_START, config.CORRECTION_END, config.CORRECTION_VERSION
    ev = stream_raw_events(spark, data_dir)
    bad = (
        (F.col("kind") == config.KIND_RENEW)
        & (F.col("version") == version)
        & in_window("event_time", start, end)
    )
    kept = ev.where(~F.coalesce(bad, F.lit(False))).select(
        *LOG_KEY, "event_time", "kind", "base_wei", "premium_wei", F.lit(False).alias("corrected")
    )
    curated = stream_table(spark, data_dir, "renewed_v4_curated")
    fixed = curated.where(in_window("evt_block_time", start, end)).select(
        *LOG_KEY,
        F.col("evt_block_time").alias("event_time"),
        F.lit(config.KIND_RENEW).alias("kind"),
        F.col("cost").cast("decimal(38,0)").alias("base_wei"),
        F.lit(0).cast("decimal(38,0)").alias("premium_wei"),
        F.lit(True).alias("corrected"),
    )
    pays = kept.unionByName(fixed).dropDuplicates([*LOG_KEY, "corrected"])
    reg = F.col("kind") == config.KIND_REGISTER
    ren = F.col("kind") == config.KIND_RENEW
    agg = pays.groupBy(month_of("event_time").alias("month")).agg(
        F.sum(F.when(reg, F.col("base_wei"))).alias("registration_wei"),
        F.sum(F.when(reg, F.col("premium_wei"))).alias("premium_wei"),
        F.sum(F.when(ren, F.col("base_wei"))).alias("renewal_wei"),
    )
    zero = F.lit(0).cast("decimal(38,0)")
    amounts = [
        F.coalesce(F.col(c), zero).cast("decimal(38,0)").alias(c)
        for c in ("registration_wei", "premium_wei", "renewal_wei")
    ]
    return _run_totals(agg, out_dir, lambda totals: totals.select("month", *amounts))


# Ledger revenue -----------------------------------------------------------


def streaming_ledger_revenue(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Monthly ledger revenue kept current as accounting lines stream in.

    Identical lines are separate entries, so nothing is deduplicated; the
    state holds exact decimal sums, which are rounded when the result is written.
    """
    prepare(spark)
    lines = stream_table(spark, data_dir, "ledger_entries")
    kept = lines.where(
        (F.col("ledger") == config.LEDGER_REVENUE_BOOK)
        & F.col("account").isin(*config.LEDGER_ACCOUNT_CATEGORY)
        & (F.col("amount") > 0)
    )
    label = None
    for account, name in config.LEDGER_ACCOUNT_CATEGORY.items():
        cond = F.col("account") == account
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    agg = kept.groupBy(month_of("period").alias("month"), label.alias("category")).agg(
        F.sum("amount").alias("usd"), F.sum("token_amount").alias("eth")
    )
    rounded = [
        round_decimal_to_double("usd", 2).alias("revenue_usd"),
        round_decimal_to_double("eth", 6).alias("revenue_eth"),
    ]
    return _run_totals(agg, out_dir, lambda totals: totals.select("month", "category", *rounded))


# Active names -------------------------------------------------------------


def merge_intervals(spans: DataFrame, grace_days: int = config.GRACE_DAYS) -> DataFrame:
    """Lease intervals of each name from events and earlier intervals.

    Reads ``name_id``, ``start_time`` and ``end_time``; an event runs from its
    time to its expiry. A span opens an interval when it starts later than the
    grace period after every earlier end. Spans that start together share one. A
    later event can only join intervals, never split them, so merging in
    steps gives the same intervals as merging all events at once. ``last_time``, if
    there is one, stays the latest of each interval.
    """
    name = Window.partitionBy("name_id").orderBy("start_time", "end_time")
    earlier_end = F.max("end_time").over(name.rowsBetween(Window.unboundedPreceding, -1))
    together = F.coalesce(F.lag("start_time").over(name) == F.col("start_time"), F.lit(False))
    opens = (earlier_end.isNull() | (add_days(earlier_end, grace_days) < F.col("start_time"))) & ~together
    numbered = spans.withColumn("opens", opens.cast("int")).withColumn("interval_id", F.sum("opens").over(name))
    merged = numbered.groupBy("name_id", "interval_id")
    latest = [F.max(c).alias(c) for c in ("end_time", "last_time") if c in spans.columns]
    return merged.agg(F.min("start_time").alias("start_time"), *latest).drop("interval_id")


def streaming_active_names(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
    grace_days: int = config.GRACE_DAYS,
) -> DataFrame:
    """The active-name series kept current as logs stream in.

    The lease intervals of each name are kept, not its whole history. A late
    renewal that joins two intervals rewrites past months. All runs into one
    ``out_dir`` take the same ``as_of`` and ``grace_days``.
    """
    prepare(spark)
    until = F.col("event_time") <= lit_ts(as_of)
    spans = stream_raw_events(spark, data_dir).where(until).select(
        "name_id", F.col("event_time").alias("start_time"), F.col("expires_at").alias("end_time")
    )
    return _run_merged(
        spans,
        out_dir,
        lambda rows: merge_intervals(rows, grace_days),
        lambda intervals: active_names_per_month(intervals, as_of),
    )


# Released names -----------------------------------------------------------


def released_leases(intervals: DataFrame, now: Column, grace_days: int = config.GRACE_DAYS) -> DataFrame:
    """Leases whose grace period had ended before ``now`` without another event."""
    released = add_days("end_time", grace_days)
    return intervals.where(released < now).select(
        "name_id",
        F.col("start_time").alias("leased_at"),
        F.col("end_time").alias("expired_at"),
        released.alias("released_at"),
    )


def grace_end_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
    grace_days: int = config.GRACE_DAYS,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Names released without a renewal, kept current as logs stream in.

    Each micro-batch publishes the alerts as of the latest event so far. A late event
    that continues a lease takes its alert away or moves it to the new end. Once all
    available logs are read, the alerts are those as of ``as_of``.
    """
    prepare(spark)
    events = stream_raw_events(spark, data_dir, files_per_trigger).where(F.col("event_time") <= lit_ts(as_of))
    leases = events.select(
        "name_id",
        F.col("event_time").alias("start_time"),
        F.col("expires_at").alias("end_time"),
        F.col("event_time").alias("last_time"),
    )

    def merge(rows: DataFrame) -> DataFrame:
        return merge_intervals(rows, grace_days)

    def raised(intervals: DataFrame) -> DataFrame:
        latest = intervals.agg(F.max(F.unix_micros("last_time"))).first()[0]
        return released_leases(intervals, F.timestamp_micros(F.lit(latest).cast("long")), grace_days)

    _run_merged(leases, out_dir, merge, raised)
    return publish(released_leases(_merged(spark, out_dir, merge), lit_ts(as_of), grace_days), os.path.join(out_dir, "result"))


GRACE_END_ALERTS_SQL = "WITH " + LIFECYCLE_CTE + """
SELECT name_id, start_time AS leased_at, end_time AS expired_at, end_time + INTERVAL 90 DAY AS released_at
FROM intervals WHERE end_time + INTERVAL 90 DAY < TIMESTAMP '2026-07-01'
"""
