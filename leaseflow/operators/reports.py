"""Report tables behind the charts and the printed summary.

Every input here is a monthly metric (a few hundred rows at most), so these
transforms are cheap; they are still DataFrame transforms so that a report
can be built next to the metrics without collecting anything.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaseflow import config
from leaseflow.functions.columns import add_months, lit_ts, month_of, pct
from leaseflow.operators.events import PAYMENTS_PART as _PAYMENTS_PART
from leaseflow.operators.lifecycle import LIFECYCLE_CTE as _LIFECYCLE_CTE
from leaseflow.operators.revenue import REVENUE_PART as _REVENUE_PART

def _zero() -> F.Column:
    return F.lit(0).cast("long")


def actions_pivot(actions: DataFrame) -> DataFrame:
    """One row per month with the three categories as zero-filled columns."""
    p = actions.groupBy("month").pivot("category", list(config.ACTION_CATEGORIES)).agg(
        F.sum("actions")
    )
    return p.select(
        "month",
        *[
            F.coalesce(F.col(cat), _zero()).cast("long").alias(cat.lower())
            for cat in config.ACTION_CATEGORIES
        ],
    )


def action_totals(actions: DataFrame) -> DataFrame:
    """All-time action counts, overall and per category."""

    def part(cat: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("category") == cat, F.col("actions"))), _zero())

    return actions.agg(
        F.coalesce(F.sum("actions"), _zero()).cast("long").alias("total_actions"),
        part(config.REGISTRATION).cast("long").alias("registration_actions"),
        part(config.PREMIUM).cast("long").alias("premium_actions"),
        part(config.RENEWAL).cast("long").alias("renewal_actions"),
    )


def _cents(col: str) -> F.Column:
    """A two-decimal USD double as exact cents, so sums do not drift."""
    return F.round(F.col(col) * 100).cast("long")


def revenue_mix(revenue: DataFrame) -> DataFrame:
    """All-time USD revenue overall and per category with percentage shares.

    Sums are of the rounded monthly values and are carried in whole cents.
    """
    cols = ["total_usd", "registration_usd", "premium_usd", "renewal_usd"]
    s = revenue.agg(*[F.coalesce(F.sum(_cents(c)), _zero()).alias(c) for c in cols])

    def share(c: str) -> F.Column:
        # 100 * part / total rounded half up to one decimal, in integers.
        num = F.col(c).cast("decimal(38,0)") * 2000 + F.col("total_usd")
        den = F.col("total_usd").cast("decimal(38,0)") * 2
        q = (num - F.pmod(num, den)) / den
        pos = q.cast("decimal(38,0)").cast("double") / 10.0
        return F.when(F.col("total_usd") > 0, pos).when(
            F.col("total_usd") < 0, F.round(F.lit(100.0) * F.col(c) / F.col("total_usd"), 1)
        )

    return s.select(
        *[(F.col(c) / 100.0).alias(c) for c in cols],
        share("registration_usd").alias("registration_pct"),
        share("premium_usd").alias("premium_pct"),
        share("renewal_usd").alias("renewal_pct"),
    )


def revenue_run_rate(revenue: DataFrame, n: int = config.RUN_RATE_MONTHS) -> DataFrame:
    """Mean total USD of the ``n`` latest revenue months (rows, not calendar)."""
    last = revenue.orderBy(F.desc("month")).limit(n)
    return last.agg(
        F.count(F.lit(1)).cast("long").alias("months_used"),
        F.avg("total_usd").alias("run_rate_usd"),
    )


def net_change_direction(active: DataFrame) -> DataFrame:
    """Labels each month of the active-name series a gain or a loss."""
    return active.select(
        "month",
        "net_change",
        F.when(F.col("net_change") >= 0, F.lit("gain")).otherwise(F.lit("loss")).alias("direction"),
    )


def renewal_rate_series(cohorts: DataFrame, min_sample: int = config.MIN_COHORT_TERMS) -> DataFrame:
    """Cohorts with at least ``min_sample`` terms."""
    return cohorts.where(F.col("terms_expiring") >= min_sample).select(
        "expiry_month", "terms_expiring", "renewal_rate_pct"
    )


def latest_snapshot(active: DataFrame, wallets: DataFrame) -> DataFrame:
    """Latest active-name and wallet totals, each from its own last month.

    The two monthly series are stacked with a source tag and reduced by one
    global aggregate: each output takes the value at the greatest month of
    its own source (``max_by`` skips rows whose ordering is NULL, which the
    other source's rows are). No join is needed to put the two on one row.
    """
    stacked = active.select(
        F.lit("a").alias("_src"), "month", F.col("cumulative_active").cast("long").alias("_v")
    ).unionByName(
        wallets.select(F.lit("w").alias("_src"), "month", F.col("cumulative_wallets").cast("long").alias("_v"))
    )

    def month_of_source(src: str) -> F.Column:
        return F.when(F.col("_src") == src, F.col("month"))

    return stacked.agg(
        F.max(month_of_source("a")).alias("active_month"),
        F.max_by("_v", month_of_source("a")).alias("latest_active"),
        F.max(month_of_source("w")).alias("wallet_month"),
        F.max_by("_v", month_of_source("w")).alias("total_wallets"),
    )


def recent_renewal_rate(
    cohorts: DataFrame, n: int = config.RECENT_COHORTS, min_sample: int = config.MIN_COHORT_TERMS
) -> DataFrame:
    """Simple and term-weighted rate over the ``n`` latest large cohorts."""
    last = renewal_rate_series_full(cohorts, min_sample).orderBy(F.desc("expiry_month")).limit(n)
    g = last.agg(
        F.count(F.lit(1)).cast("long").alias("cohorts_used"),
        F.avg("renewal_rate_pct").alias("simple_rate_pct"),
        F.coalesce(F.sum("terms_expiring"), _zero()).cast("long").alias("terms"),
        F.coalesce(F.sum("renewed_count"), _zero()).cast("long").alias("renewed"),
    )
    return g.withColumn(
        "weighted_rate_pct",
        F.when(F.col("terms") > 0, F.lit(100.0) * F.col("renewed") / F.col("terms")).otherwise(
            F.lit(0.0)
        ),
    )


def renewal_rate_series_full(cohorts: DataFrame, min_sample: int) -> DataFrame:
    return cohorts.where(F.col("terms_expiring") >= min_sample)


def _m0(as_of: _dt.datetime) -> F.Column:
    return month_of(lit_ts(as_of))


def expirations_pivot(
    upcoming: DataFrame,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
    horizon_months: int = config.HORIZON_MONTHS,
) -> DataFrame:
    """Month by tenure-bucket grid of expirations inside the horizon."""
    near = upcoming.where(F.col("expiry_month") < add_months(_m0(as_of), horizon_months))
    names = ["one_shot", "one_renewal", "two_renewals", "three_plus"]
    p = near.groupBy("expiry_month").pivot("tenure_bucket", list(config.TENURE_BUCKETS)).agg(
        F.sum("names")
    )
    cols = [
        F.coalesce(F.col(f"`{b}`"), _zero()).cast("long").alias(n)
        for b, n in zip(config.TENURE_BUCKETS, names)
    ]
    out = p.select("expiry_month", *cols)
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return out.withColumn("total", total.cast("long"))


def expiration_horizon_split(
    upcoming: DataFrame,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
    horizon_months: int = config.HORIZON_MONTHS,
) -> DataFrame:
    """Expirations inside and beyond the horizon."""
    edge = add_months(_m0(as_of), horizon_months)
    return upcoming.agg(
        F.coalesce(F.sum(F.when(F.col("expiry_month") < edge, F.col("names"))), _zero())
        .cast("long")
        .alias("within_horizon"),
        F.coalesce(F.sum(F.when(F.col("expiry_month") >= edge, F.col("names"))), _zero())
        .cast("long")
        .alias("beyond_horizon"),
    )


def one_shot_exposure(
    upcoming: DataFrame,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
    months: int = config.NEXT_YEAR_MONTHS,
) -> DataFrame:
    """Live names never renewed, overall and in the next ``months`` months."""
    m0 = _m0(as_of)
    soon = (F.col("expiry_month") >= m0) & (F.col("expiry_month") < add_months(m0, months))
    one = F.col("tenure_bucket") == config.TENURE_BUCKETS[0]

    def total(cond) -> F.Column:
        v = F.col("names") if cond is None else F.when(cond, F.col("names"))
        return F.coalesce(F.sum(v), _zero()).cast("long")

    g = upcoming.agg(
        total(None).alias("total_names"),
        total(one).alias("one_shot_names"),
        total(soon).alias("next12_names"),
        total(soon & one).alias("next12_one_shot"),
    )
    return g.select(
        "total_names",
        "one_shot_names",
        pct("one_shot_names", "total_names").alias("one_shot_pct"),
        "next12_names",
        "next12_one_shot",
        pct("next12_one_shot", "next12_names").alias("next12_one_shot_pct"),
    )


# DuckDB SQL used by the tests to check these reports on the same tables.
# The metric CTEs are shared with the operators' own checks.

METRICS_CTE = _LIFECYCLE_CTE + "," + _PAYMENTS_PART + "," + _REVENUE_PART + """,
actions AS (
    SELECT date_trunc('month', event_time) AS month,
           CASE WHEN kind = 'renew' THEN 'Renewal'
                WHEN COALESCE(premium_wei, 0) > 0 THEN 'Premium'
                ELSE 'Registration' END AS category,
           CAST(COUNT(*) AS BIGINT) AS actions
    FROM events GROUP BY 1, 2
),
wallet_series AS (
    SELECT month, CAST(SUM(n) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_wallets
    FROM (SELECT month, COUNT(*) AS n
          FROM (SELECT wallet, date_trunc('month', MIN(event_time)) AS month
                FROM events WHERE wallet IS NOT NULL GROUP BY wallet)
          GROUP BY month)
)
"""

ACTIONS_PIVOT_SQL = "WITH " + METRICS_CTE + """
SELECT month,
       CAST(SUM(actions) FILTER (WHERE category = 'Registration') AS BIGINT) AS registration,
       CAST(SUM(actions) FILTER (WHERE category = 'Premium') AS BIGINT) AS premium,
       CAST(SUM(actions) FILTER (WHERE category = 'Renewal') AS BIGINT) AS renewal
FROM actions GROUP BY month
""".replace("SUM(actions) FILTER (WHERE category = 'Registration')",
            "COALESCE(SUM(actions) FILTER (WHERE category = 'Registration'), 0)").replace(
    "SUM(actions) FILTER (WHERE category = 'Premium')",
    "COALESCE(SUM(actions) FILTER (WHERE category = 'Premium'), 0)").replace(
    "SUM(actions) FILTER (WHERE category = 'Renewal')",
    "COALESCE(SUM(actions) FILTER (WHERE category = 'Renewal'), 0)")

ACTION_TOTALS_SQL = "WITH " + METRICS_CTE + """
SELECT CAST(COALESCE(SUM(actions), 0) AS BIGINT) AS total_actions,
       CAST(COALESCE(SUM(actions) FILTER (WHERE category = 'Registration'), 0) AS BIGINT) AS registration_actions,
       CAST(COALESCE(SUM(actions) FILTER (WHERE category = 'Premium'), 0) AS BIGINT) AS premium_actions,
       CAST(COALESCE(SUM(actions) FILTER (WHERE category = 'Renewal'), 0) AS BIGINT) AS renewal_actions
FROM actions
"""

REVENUE_MIX_SQL = "WITH " + METRICS_CTE + """
, cents AS (
    SELECT CAST(COALESCE(SUM(CAST(ROUND(total_usd * 100) AS BIGINT)), 0) AS HUGEINT) AS t,
           CAST(COALESCE(SUM(CAST(ROUND(registration_usd * 100) AS BIGINT)), 0) AS HUGEINT) AS r,
           CAST(COALESCE(SUM(CAST(ROUND(premium_usd * 100) AS BIGINT)), 0) AS HUGEINT) AS p,
           CAST(COALESCE(SUM(CAST(ROUND(renewal_usd * 100) AS BIGINT)), 0) AS HUGEINT) AS n
    FROM usd
)
SELECT t / 100.0 AS total_usd, r / 100.0 AS registration_usd, p / 100.0 AS premium_usd,
       n / 100.0 AS renewal_usd,
       CASE WHEN t > 0 THEN ((2000 * r + t) // (2 * t)) / 10.0 END AS registration_pct,
       CASE WHEN t > 0 THEN ((2000 * p + t) // (2 * t)) / 10.0 END AS premium_pct,
       CASE WHEN t > 0 THEN ((2000 * n + t) // (2 * t)) / 10.0 END AS renewal_pct
FROM cents
"""

REVENUE_RUN_RATE_SQL = "WITH " + METRICS_CTE + """
SELECT CAST(COUNT(*) AS BIGINT) AS months_used, AVG(total_usd) AS run_rate_usd
FROM (SELECT * FROM usd ORDER BY month DESC LIMIT 3)
"""

NET_CHANGE_DIRECTION_SQL = "WITH " + METRICS_CTE + """
SELECT month, net_change, CASE WHEN net_change >= 0 THEN 'gain' ELSE 'loss' END AS direction
FROM active
"""

RENEWAL_RATE_SERIES_SQL = "WITH " + METRICS_CTE + """
SELECT expiry_month, terms_expiring, renewal_rate_pct FROM cohorts WHERE terms_expiring >= 100
"""

LATEST_SNAPSHOT_SQL = "WITH " + METRICS_CTE + """
SELECT (SELECT MAX(month) FROM active) AS active_month,
       (SELECT cumulative_active FROM active ORDER BY month DESC LIMIT 1) AS latest_active,
       (SELECT MAX(month) FROM wallet_series) AS wallet_month,
       (SELECT cumulative_wallets FROM wallet_series ORDER BY month DESC LIMIT 1) AS total_wallets
"""

RECENT_RENEWAL_RATE_SQL = "WITH " + METRICS_CTE + """
, recent AS (
    SELECT * FROM cohorts WHERE terms_expiring >= 100 ORDER BY expiry_month DESC LIMIT 6
)
SELECT CAST(COUNT(*) AS BIGINT) AS cohorts_used, AVG(renewal_rate_pct) AS simple_rate_pct,
       CAST(COALESCE(SUM(terms_expiring), 0) AS BIGINT) AS terms,
       CAST(COALESCE(SUM(renewed_count), 0) AS BIGINT) AS renewed,
       CASE WHEN COALESCE(SUM(terms_expiring), 0) > 0
            THEN 100.0 * SUM(renewed_count) / SUM(terms_expiring) ELSE 0.0 END AS weighted_rate_pct
FROM recent
"""

_BUCKET_SUMS = """
       CAST(COALESCE(SUM(names) FILTER (WHERE tenure_bucket = '0 renewals (one-shot)'), 0) AS BIGINT) AS one_shot,
       CAST(COALESCE(SUM(names) FILTER (WHERE tenure_bucket = '1 renewal'), 0) AS BIGINT) AS one_renewal,
       CAST(COALESCE(SUM(names) FILTER (WHERE tenure_bucket = '2 renewals'), 0) AS BIGINT) AS two_renewals,
       CAST(COALESCE(SUM(names) FILTER (WHERE tenure_bucket = '3+ renewals'), 0) AS BIGINT) AS three_plus,
       CAST(SUM(names) AS BIGINT) AS total"""

EXPIRATIONS_PIVOT_SQL = "WITH " + METRICS_CTE + """
SELECT expiry_month,""" + _BUCKET_SUMS + """
FROM upcoming WHERE expiry_month < TIMESTAMP '2028-07-01' GROUP BY expiry_month
"""

EXPIRATION_HORIZON_SPLIT_SQL = "WITH " + METRICS_CTE + """
SELECT CAST(COALESCE(SUM(names) FILTER (WHERE expiry_month < TIMESTAMP '2028-07-01'), 0) AS BIGINT) AS within_horizon,
       CAST(COALESCE(SUM(names) FILTER (WHERE expiry_month >= TIMESTAMP '2028-07-01'), 0) AS BIGINT) AS beyond_horizon
FROM upcoming
"""

ONE_SHOT_EXPOSURE_SQL = "WITH " + METRICS_CTE + """
, s AS (
    SELECT COALESCE(SUM(names), 0) AS total_names,
           COALESCE(SUM(names) FILTER (WHERE tenure_bucket = '0 renewals (one-shot)'), 0) AS one_shot_names,
           COALESCE(SUM(names) FILTER (WHERE expiry_month >= TIMESTAMP '2026-07-01'
                                         AND expiry_month < TIMESTAMP '2027-07-01'), 0) AS next12_names,
           COALESCE(SUM(names) FILTER (WHERE expiry_month >= TIMESTAMP '2026-07-01'
                                         AND expiry_month < TIMESTAMP '2027-07-01'
                                         AND tenure_bucket = '0 renewals (one-shot)'), 0) AS next12_one_shot
    FROM upcoming
)
SELECT CAST(total_names AS BIGINT) AS total_names, CAST(one_shot_names AS BIGINT) AS one_shot_names,
       CASE WHEN total_names > 0 THEN 100.0 * one_shot_names / total_names END AS one_shot_pct,
       CAST(next12_names AS BIGINT) AS next12_names, CAST(next12_one_shot AS BIGINT) AS next12_one_shot,
       CASE WHEN next12_names > 0 THEN 100.0 * next12_one_shot / next12_names END AS next12_one_shot_pct
FROM s
"""

REVENUE_PER_ACTIVE_NAME_SQL = "WITH " + METRICS_CTE + """
SELECT u.month, u.total_usd, a.cumulative_active,
       CASE WHEN u.total_usd IS NOT NULL AND a.cumulative_active <> 0
            THEN u.total_usd / a.cumulative_active END AS usd_per_active
FROM usd u JOIN active a ON u.month = a.month
"""
