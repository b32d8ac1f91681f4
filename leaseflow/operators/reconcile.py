"""Comparisons of the event-based metrics with independent sources."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseflow import config
from leaseflow.functions.columns import lit_ts, month_of
from leaseflow.operators.events import PAYMENTS_PART as _PAYMENTS_PART
from leaseflow.operators.ledger import LEDGER_USD_CTE as _LEDGER_USD_CTE
from leaseflow.operators.lifecycle import LIFECYCLE_CTE as _LIFECYCLE_CTE
from leaseflow.operators.lifecycle import SNAPSHOT_LIFECYCLE_CTE as _SNAPSHOT_LIFECYCLE_CTE
from leaseflow.operators.lifecycle import lifecycle_ctes as _lifecycle_ctes
from leaseflow.operators.revenue import REVENUE_PART as _REVENUE_PART


def reconcile_revenue(
    revenue: DataFrame,
    ledger_usd: DataFrame,
    low_pct: float = config.RECONCILE_LOW_PCT,
    high_pct: float = config.RECONCILE_HIGH_PCT,
) -> DataFrame:
    """Monthly event revenue against ledger revenue, with the agreement band.

    Both sides have one row per month. They are stacked and grouped by
    month, which keeps months that only one side has, like a full outer
    join, with a single partially aggregated shuffle. A NULL month never
    matches, so NULL-month rows are grouped apart by side.
    """
    null = F.lit(None)
    stacked = revenue.select(
        F.lit("events").alias("_side"), "month", "total_usd", null.cast("double").alias("ledger_usd")
    ).unionByName(
        ledger_usd.select(
            F.lit("ledger").alias("_side"), "month", null.cast("double").alias("total_usd"), "ledger_usd"
        )
    )
    j = stacked.groupBy("month", F.when(F.col("month").isNull(), F.col("_side")).alias("_null_side")).agg(
        F.max("total_usd").alias("total_usd"), F.max("ledger_usd").alias("ledger_usd")
    )
    match = F.when(
        F.col("total_usd").isNotNull() & F.col("ledger_usd").isNotNull() & (F.col("ledger_usd") != 0),
        F.lit(100.0) * F.col("total_usd") / F.col("ledger_usd"),
    )
    j = j.withColumn("match_pct", match)
    return j.select(
        "month",
        "total_usd",
        "ledger_usd",
        "match_pct",
        F.when(
            F.col("match_pct").isNotNull(), F.col("match_pct").between(low_pct, high_pct)
        ).alias("within_band"),
    )


def reconcile_expirations(
    upcoming: DataFrame, snapshot: DataFrame, as_of: _dt.datetime = config.SNAPSHOT_AS_OF
) -> DataFrame:
    """Monthly upcoming expirations against an independent expiry snapshot.

    Months are matched, never labels; a month missing on one side counts 0.
    Both sides are stacked (a snapshot row counts one) and summed per month
    in one aggregate, whose partial pass shrinks the snapshot to one row per
    month and task before the shuffle; no join is needed. Both sides only
    have months after ``as_of``, never NULL.
    """
    zero = F.lit(0).cast("long")
    ours = upcoming.select("expiry_month", F.col("names").cast("long").alias("names"), zero.alias("other_names"))
    other = snapshot.where(F.col("expires") > lit_ts(as_of)).select(
        month_of("expires").alias("expiry_month"), zero.alias("names"), F.lit(1).cast("long").alias("other_names")
    )
    j = ours.unionByName(other).groupBy("expiry_month").agg(
        F.sum("names").alias("names"), F.sum("other_names").alias("other_names")
    )
    names = F.coalesce(F.col("names"), zero)
    others = F.coalesce(F.col("other_names"), zero)
    return j.select(
        "expiry_month",
        names.alias("names"),
        others.alias("other_names"),
        (names - others).alias("delta"),
    )


def metric_restatements(earlier: dict[str, DataFrame], later: dict[str, DataFrame]) -> DataFrame:
    """Months of an earlier report whose value has changed or gone since.

    Both map a metric's name to its rows of month and value. Months that only the later
    report has are new, and have no row."""
    found = []
    for metric, before in earlier.items():
        both = before.withColumnRenamed("value", "earlier_value").join(later[metric].withColumnRenamed("value", "later_value"), "month", "left")
        found.append(both.where(~F.col("earlier_value").eqNullSafe(F.col("later_value"))).select(F.lit(metric).alias("metric"), "*"))
    return reduce(DataFrame.unionByName, found).select(
        "metric", "month", F.col("earlier_value").cast("double"), F.col("later_value").cast("double")
    )



# DuckDB SQL used by the tests to check these comparisons on the same tables.

_RECONCILE_TEMPLATE = "WITH " + _SNAPSHOT_LIFECYCLE_CTE + "," + _PAYMENTS_PART + "," + _REVENUE_PART + "," + _LEDGER_USD_CTE + """
, joined AS (
    SELECT COALESCE(u.month, l.month) AS month, u.total_usd, l.ledger_usd,
           CASE WHEN u.total_usd IS NOT NULL AND l.ledger_usd IS NOT NULL AND l.ledger_usd <> 0
                THEN 100.0 * u.total_usd / l.ledger_usd END AS match_pct
    FROM usd u FULL OUTER JOIN {book} l ON u.month = l.month
)
SELECT month, total_usd, ledger_usd, match_pct,
       CASE WHEN match_pct IS NOT NULL THEN match_pct BETWEEN 94 AND 102 END AS within_band
FROM joined
"""

RECONCILE_REVENUE_SQL = _RECONCILE_TEMPLATE.replace("{book}", "ledger_usd")
RECONCILE_REVENUE_CASH_SQL = _RECONCILE_TEMPLATE.replace("{book}", "cash_usd")

RECONCILE_EXPIRATIONS_SQL = "WITH " + _SNAPSHOT_LIFECYCLE_CTE + """
, ours AS (SELECT expiry_month, SUM(names) AS names FROM upcoming GROUP BY 1),
other AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(expires))) AS expiry_month, COUNT(*) AS other_names
    FROM expiry_snapshot WHERE make_timestamp(epoch_us(expires)) > TIMESTAMP '2026-06-20 00:00:00'
    GROUP BY 1
)
SELECT COALESCE(o.expiry_month, s.expiry_month) AS expiry_month,
       CAST(COALESCE(o.names, 0) AS BIGINT) AS names,
       CAST(COALESCE(s.other_names, 0) AS BIGINT) AS other_names,
       CAST(COALESCE(o.names, 0) - COALESCE(s.other_names, 0) AS BIGINT) AS delta
FROM ours o FULL OUTER JOIN other s ON o.expiry_month = s.expiry_month
"""

_REPORT = """(WITH {ctes}
    SELECT 'active_names' AS metric, month, CAST(cumulative_active AS DOUBLE) AS value FROM active
    UNION ALL SELECT 'renewal_rate', expiry_month, renewal_rate_pct FROM cohorts)"""

METRIC_RESTATEMENTS_SQL = f"""
SELECT metric, month, e.value AS earlier_value, l.value AS later_value
FROM {_REPORT.format(ctes=_lifecycle_ctes("TIMESTAMP '2026-06-01 00:00:00'"))} e
LEFT JOIN {_REPORT.format(ctes=_LIFECYCLE_CTE)} l USING (metric, month)
WHERE e.value IS DISTINCT FROM l.value
"""
