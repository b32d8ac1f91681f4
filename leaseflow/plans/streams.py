"""``(spark, data_dir)`` forms of the streaming jobs.

Each run streams the tables of ``data_dir`` into a fresh folder below the
shared checkpoint root and returns the current result once all available
input has been read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaseflow.session import scratch_path
from leaseflow.streaming import jobs


def streaming_actions_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.streaming_actions_per_month(spark, data_dir, scratch_path(spark, "stream-actions"))


def streaming_new_wallets_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.streaming_new_wallets_per_month(spark, data_dir, scratch_path(spark, "stream-wallets"))


def streaming_token_revenue_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.streaming_token_revenue_per_month(spark, data_dir, scratch_path(spark, "stream-revenue"))


def streaming_active_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.streaming_active_names(spark, data_dir, scratch_path(spark, "stream-active"))


def streaming_ledger_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.streaming_ledger_revenue(spark, data_dir, scratch_path(spark, "stream-ledger"))


def grace_end_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.grace_end_alerts(spark, data_dir, scratch_path(spark, "stream-released"))
