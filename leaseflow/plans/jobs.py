"""Jobs that write tables: ingest, result exports, metric refresh, reports.

Each job takes an output location. The ``(spark, data_dir)`` forms at the
bottom write below the cluster's shared checkpoint folder (see
``leaseflow.session.checkpoint_root``) in a fresh folder per run.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaseflow import config
from leaseflow.functions.columns import lit_ts
from leaseflow.operators import activity, events, ledger, lifecycle, reports, revenue
from leaseflow.plans import catalog
from leaseflow.session import prepare, scratch_path, write_scratch
from leaseflow.sources import exports, ingest, schemas
from leaseflow.sources.tables import RegistryTables
from leaseflow.sources.versions import folders, publish, published

# The nine monthly metrics a refresh computes, in the order they are written.
REFRESH_METRICS = (
    "actions_per_month",
    "revenue_usd_by_category",
    "active_names_per_month",
    "new_wallets_per_month",
    "renewal_rate_per_month",
    "upcoming_expirations",
    "ledger_revenue_per_month",
    "ledger_revenue_by_account",
    "premium_proportion",
)


def _stamp(as_of: _dt.datetime) -> str:
    return as_of.astimezone(config.UTC).strftime("%Y%m%dT%H%M%SZ")


def metric_path(output_dir: str, metric: str, as_of: _dt.datetime) -> str:
    """Folder of one metric result computed as of ``as_of``."""
    return os.path.join(output_dir, metric, f"as_of={_stamp(as_of)}")


def input_id(spark: SparkSession, data_dir: str) -> str:
    """Tells inputs apart by the path, size and time of each file of the tables."""
    folders = [os.path.join(data_dir, f"{table}.parquet") for table in (*schemas.EVENT_TABLES, *schemas.OTHER_TABLES)]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folders)
    digest = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return str(files.agg(F.sum(digest)).first()[0])


def read_metric(spark: SparkSession, output_dir: str, metric: str, as_of: _dt.datetime) -> DataFrame:
    """Reads the published result of a metric; there is none before its first
    refresh has finished."""
    path = metric_path(output_dir, metric, as_of)
    source = published(spark, os.path.join(path, "published")).first()["source"]
    return spark.read.parquet(os.path.join(path, source))


def monthly_metrics(tables: RegistryTables, as_of: _dt.datetime) -> dict[str, DataFrame]:
    """The nine monthly metrics, all from one event log and one table of leases.

    Both are written to the shared folder first: each is the costly part of
    several metrics.
    """
    log = write_scratch(events.unify_events(tables, by_name=True), "event-log")
    intervals = write_scratch(lifecycle.active_intervals(log, as_of), "lease-intervals")
    payments = events.splice_corrections(log, tables.curated)
    return {
        "actions_per_month": activity.actions_per_month(log),
        "revenue_usd_by_category": revenue.revenue_usd_by_category(
            revenue.monthly_token_revenue(payments), revenue.monthly_avg_price(tables.prices)
        ),
        "active_names_per_month": lifecycle.active_names_per_month(intervals, as_of),
        "new_wallets_per_month": activity.new_wallets_per_month(activity.first_seen_wallets(log)),
        "renewal_rate_per_month": lifecycle.renewal_rate_per_month(lifecycle.score_terms(log, as_of)),
        "upcoming_expirations": lifecycle.upcoming_expirations(intervals, as_of),
        "ledger_revenue_per_month": ledger.ledger_revenue_per_month(tables.ledger),
        "ledger_revenue_by_account": ledger.ledger_revenue_by_account(tables.ledger),
        "premium_proportion": revenue.premium_proportion(log),
    }


def metrics_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Computes the nine monthly metrics as of ``as_of`` and writes each.

    Each result goes to a new folder named for the metric, ``as_of`` and the
    input it was made from, and carries an ``as_of`` column. Only then is it
    published, by naming that folder in a small table that readers follow, so
    they always find the old or the new result. Running again resumes: results
    of the same input are kept, and a changed input gives new ones. Returns one
    row per metric with its row count.
    """
    prepare(spark)
    source = f"input={input_id(spark, data_dir)}"
    paths = {metric: os.path.join(metric_path(output_dir, metric, as_of), source) for metric in REFRESH_METRICS}
    missing = [metric for metric, path in paths.items() if not folders(spark, path)]
    computed = monthly_metrics(RegistryTables.load(spark, data_dir), as_of) if missing else {}
    for metric in missing:
        rows = computed[metric]
        rows = rows.orderBy(*rows.columns[:2]).withColumn("as_of", lit_ts(as_of))
        rows.write.mode("overwrite").parquet(paths[metric])
    counts = []
    for metric, path in paths.items():
        pointer = os.path.join(os.path.dirname(path), "published")
        if not folders(spark, os.path.join(pointer, "version=*")) or published(spark, pointer).first()["source"] != source:
            publish(spark.createDataFrame([(source,)], "source string").coalesce(1), pointer)
        counts.append((metric, spark.read.parquet(path).count()))
    schema = T.StructType(
        [
            T.StructField("metric", T.StringType()),
            T.StructField("row_count", T.LongType()),
        ]
    )
    return spark.createDataFrame(counts, schema).withColumn("as_of", lit_ts(as_of))


# Row schemas of the exported metrics the reports read.
_EXPORT_SCHEMAS = {
    "actions_per_month": "month timestamp, category string, actions bigint",
    "revenue_usd_by_category": (
        "month timestamp, registration_usd double, premium_usd double, renewal_usd double, "
        "total_usd double, registration_eth double, premium_eth double, renewal_eth double"
    ),
    "active_names_per_month": "month timestamp, net_change bigint, cumulative_active bigint",
    "new_wallets_per_month": "month timestamp, new_wallets bigint, cumulative_wallets bigint",
    "renewal_rate_per_month": (
        "expiry_month timestamp, terms_expiring bigint, renewed_count bigint, "
        "churned_count bigint, renewal_rate_pct double"
    ),
    "upcoming_expirations": (
        "expiry_month timestamp, tenure_bucket string, names bigint, total_renewals_in_bucket bigint"
    ),
}


def export_schema(metric: str) -> T.StructType:
    return T.StructType.fromDDL(_EXPORT_SCHEMAS[metric])


def build_chart_reports(
    spark: SparkSession, export_dir: str, output_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Builds the eleven report tables from exported metric envelopes.

    Each report is written as Parquet under ``output_dir/<report>``; the
    returned table lists the reports with their row counts.
    """

    def load(metric: str) -> DataFrame:
        return exports.read_result_envelopes(spark, os.path.join(export_dir, metric), export_schema(metric))

    actions = load("actions_per_month")
    revenue = load("revenue_usd_by_category")
    active = load("active_names_per_month")
    wallets = load("new_wallets_per_month")
    cohorts = load("renewal_rate_per_month")
    upcoming = load("upcoming_expirations")
    built = {
        "actions_pivot": reports.actions_pivot(actions),
        "action_totals": reports.action_totals(actions),
        "revenue_mix": reports.revenue_mix(revenue),
        "revenue_run_rate": reports.revenue_run_rate(revenue),
        "net_change_direction": reports.net_change_direction(active),
        "renewal_rate_series": reports.renewal_rate_series(cohorts),
        "latest_snapshot": reports.latest_snapshot(active, wallets),
        "recent_renewal_rate": reports.recent_renewal_rate(cohorts),
        "expirations_pivot": reports.expirations_pivot(upcoming, as_of),
        "expiration_horizon_split": reports.expiration_horizon_split(upcoming, as_of),
        "one_shot_exposure": reports.one_shot_exposure(upcoming, as_of),
    }
    rows = []
    for name, df in built.items():
        path = os.path.join(output_dir, name)
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), ",".join(df.columns)))
    schema = T.StructType(
        [
            T.StructField("report", T.StringType()),
            T.StructField("rows", T.LongType()),
            T.StructField("columns", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def write_chart_reports(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Exports the metrics behind the charts below ``folder/exports``, and builds the
    report tables from them below ``folder/reports``."""
    metrics = monthly_metrics(RegistryTables.load(spark, data_dir), config.DEFAULT_AS_OF)
    for metric in _EXPORT_SCHEMAS:
        exports.write_result_envelope(metrics[metric], os.path.join(folder, "exports", metric))
    return build_chart_reports(spark, os.path.join(folder, "exports"), os.path.join(folder, "reports"))


def write_renewal_scores(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Writes the renewal probability of every live lease below ``output_dir/scores``
    and the model's held-out log loss below ``output_dir/evaluation``."""
    tables = dict(zip(("scores", "evaluation"), catalog.renewal_scores(spark, data_dir)))
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(output_dir, name))
    return spark.read.parquet(os.path.join(output_dir, "scores"))


def write_events_by_name(log: DataFrame, folder: str, table: str, buckets: int | None = None) -> DataFrame:
    """Stores an event log so that each name's events lie together, as ``table``.

    Lease queries on the table work where the events lie and don't shuffle them. The
    files go to a new folder below ``folder``, and only then does the table take them, so
    that readers find the old or the new rows. All writes of one table use the same number
    of ``buckets`` (by default, that of shuffle partitions).
    """
    spark = log.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path, staged = os.path.join(folder, uuid.uuid4().hex), f"{table}_{uuid.uuid4().hex}"
    dealt = log.repartition(buckets, "name_id").write.bucketBy(buckets, "name_id").sortBy("name_id", "event_time")
    dealt.option("path", path).saveAsTable(staged)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
        spark.sql(f"DROP TABLE {staged}")
    else:
        spark.sql(f"ALTER TABLE {staged} RENAME TO {table}")
    return spark.table(table)


def write_holding_periods(spark: SparkSession, data_dir: str, output_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Publishes each name's holding periods below ``output_dir/periods``, and transfers
    that don't fit them below ``output_dir/unexplained``."""
    publish(catalog.unexplained_transfers(spark, data_dir, as_of), os.path.join(output_dir, "unexplained"))
    return publish(catalog.holding_periods(spark, data_dir, as_of), os.path.join(output_dir, "periods"))


# Forms taking (spark, data_dir) ------------------------------------------


def registry_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates the raw event tables and writes the canonical event table."""
    return ingest.registry_event_ingest(RegistryTables.load(spark, data_dir), scratch_path(spark, "events"))


def price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the monthly price table of every token."""
    return ingest.price_ingest(RegistryTables.load(spark, data_dir).prices, scratch_path(spark, "prices"))


def ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the monthly ledger totals per book and account."""
    return ingest.ledger_ingest(RegistryTables.load(spark, data_dir).ledger, scratch_path(spark, "ledger"))


def metrics_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes the nine metrics into a fresh folder and lists what it wrote."""
    return metrics_refresh(spark, data_dir, scratch_path(spark, "metrics"))


def result_export_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports actions per month as an envelope and reads it back."""
    prepare(spark)
    df = catalog.actions_per_month(spark, data_dir)
    return exports.envelope_round_trip(df, scratch_path(spark, "exports"))


def chart_report_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the metrics behind the charts, then builds the report tables."""
    return write_chart_reports(spark, data_dir, scratch_path(spark, "charts"))


def renewal_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every live lease and writes the model's evaluation next to the scores."""
    return write_renewal_scores(spark, data_dir, scratch_path(spark, "renewal-scores"))


def events_by_name_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the event log by name and returns the table."""
    folder = scratch_path(spark, "events-by-name")
    return write_events_by_name(catalog.unify_events(spark, data_dir), folder, f"events_by_name_{os.path.basename(folder)}")


def name_holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes who held each name and when, next to the transfers that don't fit."""
    return write_holding_periods(spark, data_dir, scratch_path(spark, "holding-periods"))
