"""Distinct wallets of any period from small stored summaries.

A summary is a sketch of a few kilobytes to half a megabyte, whatever it has counted.
Sketches of months can be merged, and those of years intersected, so that questions about
periods never read the log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaseflow.functions.columns import month_of

#: Base-2 logarithms of the sketch sizes: standard errors of 0.8 % and 0.4 %.
MONTH_SIZE, YEAR_SIZE = 14, 16


def monthly_wallet_sketches(events: DataFrame) -> DataFrame:
    """A mergeable summary of each month's sending wallets."""
    known = events.where("wallet is not null")
    return known.groupBy(month_of("event_time").alias("month")).agg(F.hll_sketch_agg("wallet", F.lit(MONTH_SIZE)).alias("wallets"))


def wallets_in_any_period(sketches: DataFrame) -> DataFrame:
    """Distinct wallets from each month to each later one, from monthly summaries.

    The number of rows depends on the number of months only."""
    starts = sketches.select(F.col("month").alias("first_month"))
    ranges = starts.join(sketches, F.col("first_month") <= F.col("month"))
    upto = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_union_agg("wallets").over(upto)
    return ranges.select("first_month", F.col("month").alias("last_month"), F.hll_sketch_estimate(merged).cast("double").alias("approx_wallets"))


def yearly_wallet_sketches(events: DataFrame) -> DataFrame:
    """A summary of each year's sending wallets that can be intersected with others."""
    known = events.where("wallet is not null")
    return known.groupBy(F.year("event_time").alias("year")).agg(F.theta_sketch_agg("wallet", F.lit(YEAR_SIZE)).alias("wallets"))


def wallets_kept_between_periods(sketches: DataFrame) -> DataFrame:
    """For each pair of years, the first one's wallets and how many are active in the other."""
    later = sketches.select(F.col("year").alias("later_year"), F.col("wallets").alias("later_wallets"))
    return sketches.join(later, F.col("year") < F.col("later_year")).select(
        "year",
        "later_year",
        F.theta_sketch_estimate("wallets").cast("double").alias("year_wallets"),
        F.theta_sketch_estimate(F.theta_intersection("wallets", "later_wallets")).cast("double").alias("kept_wallets"),
    )
