"""Action counts and wallet activity from the canonical event log.

Wallets are transaction senders. Bulk senders and relayers can send a large
share of all logs, so every wallet metric aggregates with a partial
(map-side) pass before its shuffle, and distinct counts are computed by
grouping on (wallet, other key) first, which spreads a hot wallet over many
tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaseflow import config
from leaseflow.functions.columns import action_category, days_between, month_of, wei_to_token
from leaseflow.operators.events import EVENT_LOG_CTE as _EVENT_LOG_CTE
from leaseflow.operators.lifecycle import cumulative


def actions_per_month(events: DataFrame) -> DataFrame:
    """Events per UTC month and category (Registration, Premium, Renewal)."""
    return events.groupBy(
        month_of("event_time").alias("month"),
        action_category("kind", "premium_wei").alias("category"),
    ).agg(F.count(F.lit(1)).cast("long").alias("actions"))


def actions_by_version(events: DataFrame) -> DataFrame:
    """Events per UTC month, controller version and category."""
    return events.groupBy(
        month_of("event_time").alias("month"),
        "version",
        action_category("kind", "premium_wei").alias("category"),
    ).agg(F.count(F.lit(1)).cast("long").alias("actions"))


def with_wallet(events: DataFrame) -> DataFrame:
    """Events with a known sender."""
    return events.where(F.col("wallet").isNotNull())


def first_seen_wallets(events: DataFrame) -> DataFrame:
    """Each sending wallet's first action of any kind and its event count."""
    return (
        with_wallet(events)
        .groupBy("wallet")
        .agg(
            F.min("event_time").alias("first_time"),
            F.count(F.lit(1)).cast("long").alias("events"),
        )
        .select("wallet", "first_time", month_of("first_time").alias("first_month"), "events")
    )


def new_wallets_per_month(first_seen: DataFrame) -> DataFrame:
    """First-time wallets per month and the exact running count of wallets."""
    monthly = first_seen.groupBy(F.col("first_month").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("new_wallets")
    )
    return cumulative(monthly, "new_wallets", "month", "cumulative_wallets")


def wallet_months(events: DataFrame) -> DataFrame:
    """Distinct (wallet, month) pairs with activity."""
    return with_wallet(events).select("wallet", month_of("event_time").alias("month")).distinct()


def monthly_active_wallets(events: DataFrame) -> DataFrame:
    """Distinct active wallets per month, split into first-time and returning.

    A wallet is new in the month of its first event. Both counts come from
    the distinct (wallet, month) pairs, so no wallet's whole history is ever
    gathered in one place.
    """
    pairs = wallet_months(events)
    first = pairs.groupBy("wallet").agg(F.min("month").alias("first_month"))
    tagged = pairs.join(first, "wallet")
    g = tagged.groupBy("month").agg(
        F.count(F.lit(1)).cast("long").alias("active_wallets"),
        F.count(F.when(F.col("month") == F.col("first_month"), 1)).cast("long").alias("new_wallets"),
    )
    return g.withColumn("returning_wallets", F.col("active_wallets") - F.col("new_wallets"))


def wallet_retention_cohorts(events: DataFrame) -> DataFrame:
    """For each first-activity month, its wallets active in each later month."""
    pairs = wallet_months(events)
    first = pairs.groupBy("wallet").agg(F.min("month").alias("cohort_month"))
    tagged = pairs.join(first, "wallet")
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    g = tagged.groupBy("cohort_month", F.col("month").alias("activity_month")).agg(
        F.count(F.lit(1)).cast("long").alias("wallets")
    )
    # One row per cohort month on the small side: bounded by the calendar.
    g = g.join(F.broadcast(sizes), "cohort_month")
    months_since = (
        (F.year("activity_month") - F.year("cohort_month")) * 12
        + F.month("activity_month")
        - F.month("cohort_month")
    )
    return g.select(
        "cohort_month",
        "activity_month",
        months_since.cast("int").alias("months_since"),
        "wallets",
        "cohort_size",
    )


def term_length_mix(events: DataFrame) -> DataFrame:
    """Per month and kind: events, mean days paid ahead and long terms."""
    days = days_between("expires_at", "event_time")
    return events.groupBy(month_of("event_time").alias("month"), "kind").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.avg(days).alias("avg_days_ahead"),
        F.count(F.when(days >= 730, 1)).cast("long").alias("long_terms"),
    )


def approx_monthly_active_wallets(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct wallets per month (HyperLogLog++, ``rsd`` error)."""
    return (
        with_wallet(events)
        .groupBy(month_of("event_time").alias("month"))
        .agg(F.approx_count_distinct("wallet", rsd).cast("double").alias("approx_wallets"))
    )


def approx_distinct_names_per_month(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct names with an event per month (HyperLogLog++)."""
    return events.groupBy(month_of("event_time").alias("month")).agg(
        F.approx_count_distinct("name_id", rsd).cast("double").alias("approx_names")
    )


def premium_auction_summary(events: DataFrame) -> DataFrame:
    """Monthly count and size of registrations that paid a premium."""
    prem = events.where(
        (F.col("kind") == config.KIND_REGISTER) & (F.coalesce(F.col("premium_wei"), F.lit(0)) > 0)
    )
    g = prem.groupBy(month_of("event_time").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("premium_registrations"),
        F.sum("premium_wei").alias("_sum"),
        F.max("premium_wei").alias("_max"),
    )
    return g.select(
        "month",
        "premium_registrations",
        wei_to_token("_sum").alias("premium_eth"),
        wei_to_token("_max").alias("max_premium_eth"),
        (wei_to_token("_sum") / F.col("premium_registrations")).alias("avg_premium_eth"),
    )


def wallet_activity_summary(spent: DataFrame) -> DataFrame:
    """Per wallet: events by kind, distinct names, first/last time and spend.

    ``spent`` is the event log with a ``spent_wei`` column (see
    ``corrected_costs``).
    """
    return (
        with_wallet(spent)
        .groupBy("wallet")
        .agg(
            F.count(F.when(F.col("kind") == config.KIND_REGISTER, 1)).cast("long").alias("registrations"),
            F.count(F.when(F.col("kind") == config.KIND_RENEW, 1)).cast("long").alias("renewals"),
            F.count_distinct("name_id").cast("long").alias("names"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.sum("spent_wei").cast("decimal(38,0)").alias("spent_wei"),
        )
    )


def top_wallets_by_spend(spent: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` wallets that spent the most, ranked (ties by wallet bytes).

    Per-wallet totals are aggregated first; the ranking then runs over one
    row per wallet with a global top-k, which Spark plans as a per-partition
    top-k followed by a merge of ``k`` rows per partition.
    """
    totals = (
        with_wallet(spent)
        .groupBy("wallet")
        .agg(
            F.sum("spent_wei").cast("decimal(38,0)").alias("spent_wei"),
            F.count(F.lit(1)).cast("long").alias("events"),
        )
    )
    top = totals.orderBy(F.desc("spent_wei"), F.asc("wallet")).limit(k)
    w = Window.orderBy(F.desc("spent_wei"), F.asc("wallet"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "wallet", "spent_wei", "events")


def wallet_cohort_revenue(spent: DataFrame) -> DataFrame:
    """What wallets have brought in so many months after their first activity.

    One row per first-activity month and later month in which some of its wallets are
    active. ``eth_per_wallet`` is all that the cohort has spent up to then, per wallet of
    the whole cohort. ``spent`` is as in ``wallet_activity_summary``.
    """
    amount = F.coalesce(F.sum("spent_wei"), F.lit(0)).cast("decimal(38,0)").alias("spent_wei")
    # A wallet has a row per month here, however much it sends.
    months = with_wallet(spent).groupBy("wallet", month_of("event_time").alias("month")).agg(amount)
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("wallet")))
    cohorts = months.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("wallets"), amount)
    so_far = Window.partitionBy("cohort_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("spent_wei").over(so_far).cast("decimal(38,0)")
    # All wallets of a cohort are active in its first month.
    size = F.first("wallets").over(so_far)
    return cohorts.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "wallets",
        size.alias("cohort_size"),
        "spent_wei",
        total.alias("cumulative_wei"),
        (wei_to_token(total) / size).alias("eth_per_wallet"),
    )


def registration_bursts(events: DataFrame, gap: _dt.timedelta = _dt.timedelta(days=1)) -> DataFrame:
    """Runs of registrations that one wallet sends at most ``gap`` apart.

    Time is cut into spans as long as the gap. Registrations within a span belong
    together, so that they are added up before a wallet's spans are put in order: a bulk
    sender is a row per span there.
    """
    length = gap // _dt.timedelta(microseconds=1)
    sent = events.where((F.col("kind") == config.KIND_REGISTER) & F.col("wallet").isNotNull())
    cost = F.coalesce("base_wei", F.lit(0)) + F.coalesce("premium_wei", F.lit(0))
    spans = sent.groupBy("wallet", F.floor(F.unix_micros("event_time") / length).alias("span")).agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.count(F.lit(1)).alias("registrations"),
        F.sum(cost.cast("decimal(38,0)")).alias("cost_wei"),
    )
    order = Window.partitionBy("wallet").orderBy("span")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order))
    spans = spans.withColumn("opens", F.when(pause <= length, 0).otherwise(1))
    bursts = spans.withColumn("burst", F.sum("opens").over(order)).groupBy("wallet", "burst").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("registrations").alias("registrations"),
        F.sum("cost_wei").cast("decimal(38,0)").alias("cost_wei"),
    )
    return bursts.where("registrations > 1").drop("burst")


# DuckDB SQL used by the tests to check these operators on the same tables.

_CATEGORY_SQL = """CASE WHEN kind = 'renew' THEN 'Renewal'
                      WHEN COALESCE(premium_wei, 0) > 0 THEN 'Premium'
                      ELSE 'Registration' END"""

ACTIONS_PER_MONTH_SQL = "WITH " + _EVENT_LOG_CTE + f"""
SELECT date_trunc('month', event_time) AS month, {_CATEGORY_SQL} AS category,
       CAST(COUNT(*) AS BIGINT) AS actions
FROM events GROUP BY 1, 2
"""

ACTIONS_BY_VERSION_SQL = "WITH " + _EVENT_LOG_CTE + f"""
SELECT date_trunc('month', event_time) AS month, version, {_CATEGORY_SQL} AS category,
       CAST(COUNT(*) AS BIGINT) AS actions
FROM events GROUP BY 1, 2, 3
"""

FIRST_SEEN_WALLETS_SQL = "WITH " + _EVENT_LOG_CTE + """
SELECT wallet, MIN(event_time) AS first_time, date_trunc('month', MIN(event_time)) AS first_month,
       CAST(COUNT(*) AS BIGINT) AS events
FROM events WHERE wallet IS NOT NULL GROUP BY wallet
"""

NEW_WALLETS_PER_MONTH_SQL = "WITH " + _EVENT_LOG_CTE + """
, firsts AS (
    SELECT wallet, date_trunc('month', MIN(event_time)) AS month
    FROM events WHERE wallet IS NOT NULL GROUP BY wallet
),
monthly AS (SELECT month, CAST(COUNT(*) AS BIGINT) AS new_wallets FROM firsts GROUP BY month)
SELECT month, new_wallets,
       CAST(SUM(new_wallets) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS BIGINT)
           AS cumulative_wallets
FROM monthly
"""

MONTHLY_ACTIVE_WALLETS_SQL = "WITH " + _EVENT_LOG_CTE + """
, firsts AS (
    SELECT wallet, date_trunc('month', MIN(event_time)) AS first_month
    FROM events WHERE wallet IS NOT NULL GROUP BY wallet
),
pairs AS (
    SELECT DISTINCT wallet, date_trunc('month', event_time) AS month
    FROM events WHERE wallet IS NOT NULL
)
SELECT p.month, CAST(COUNT(*) AS BIGINT) AS active_wallets,
       CAST(COUNT(*) FILTER (WHERE p.month = f.first_month) AS BIGINT) AS new_wallets,
       CAST(COUNT(*) FILTER (WHERE p.month <> f.first_month) AS BIGINT) AS returning_wallets
FROM pairs p JOIN firsts f ON p.wallet = f.wallet GROUP BY p.month
"""

WALLET_RETENTION_COHORTS_SQL = "WITH " + _EVENT_LOG_CTE + """
, firsts AS (
    SELECT wallet, date_trunc('month', MIN(event_time)) AS cohort_month
    FROM events WHERE wallet IS NOT NULL GROUP BY wallet
),
sizes AS (SELECT cohort_month, CAST(COUNT(*) AS BIGINT) AS cohort_size FROM firsts GROUP BY 1),
pairs AS (
    SELECT DISTINCT wallet, date_trunc('month', event_time) AS month
    FROM events WHERE wallet IS NOT NULL
)
SELECT f.cohort_month, p.month AS activity_month,
       CAST(date_diff('month', f.cohort_month, p.month) AS INTEGER) AS months_since,
       CAST(COUNT(*) AS BIGINT) AS wallets, s.cohort_size
FROM pairs p JOIN firsts f ON p.wallet = f.wallet JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, p.month, s.cohort_size
"""

TERM_LENGTH_MIX_SQL = "WITH " + _EVENT_LOG_CTE + """
, d AS (
    SELECT date_trunc('month', event_time) AS month, kind,
           (epoch_us(expires_at) - epoch_us(event_time)) / 86400000000.0 AS days
    FROM events
)
SELECT month, kind, CAST(COUNT(*) AS BIGINT) AS events, AVG(days) AS avg_days_ahead,
       CAST(COUNT(*) FILTER (WHERE days >= 730) AS BIGINT) AS long_terms
FROM d GROUP BY 1, 2
"""

PREMIUM_AUCTION_SUMMARY_SQL = "WITH " + _EVENT_LOG_CTE + """
SELECT date_trunc('month', event_time) AS month, CAST(COUNT(*) AS BIGINT) AS premium_registrations,
       CAST(SUM(premium_wei) AS DOUBLE) / 1e18 AS premium_eth,
       CAST(MAX(premium_wei) AS DOUBLE) / 1e18 AS max_premium_eth,
       CAST(SUM(premium_wei) AS DOUBLE) / 1e18 / COUNT(*) AS avg_premium_eth
FROM events WHERE kind = 'register' AND COALESCE(premium_wei, 0) > 0 GROUP BY 1
"""

_SPENT_CTE = _EVENT_LOG_CTE + """,
fixes AS (
    SELECT DISTINCT evt_tx_hash, evt_index, cost FROM renewed_v4_curated
),
spent AS (
    SELECT e.*,
           CASE WHEN e.kind = 'renew' AND e.version IS NOT DISTINCT FROM 4
                     AND e.event_time >= TIMESTAMP '2024-12-01' AND e.event_time < TIMESTAMP '2025-10-01'
                THEN COALESCE((SELECT MAX(f.cost) FROM fixes f
                               WHERE f.evt_tx_hash = e.evt_tx_hash AND f.evt_index = e.evt_index), 0)
                ELSE e.base_wei + COALESCE(e.premium_wei, 0) END AS spent_wei
    FROM events e
)
"""

WALLET_ACTIVITY_SUMMARY_SQL = "WITH " + _SPENT_CTE + """
SELECT wallet, CAST(COUNT(*) FILTER (WHERE kind = 'register') AS BIGINT) AS registrations,
       CAST(COUNT(*) FILTER (WHERE kind = 'renew') AS BIGINT) AS renewals,
       CAST(COUNT(DISTINCT name_id) AS BIGINT) AS names,
       MIN(event_time) AS first_time, MAX(event_time) AS last_time,
       CAST(SUM(spent_wei) AS DECIMAL(38,0)) AS spent_wei
FROM spent WHERE wallet IS NOT NULL GROUP BY wallet
"""

TOP_WALLETS_BY_SPEND_SQL = "WITH " + _SPENT_CTE + """
, totals AS (
    SELECT wallet, CAST(SUM(spent_wei) AS DECIMAL(38,0)) AS spent_wei, CAST(COUNT(*) AS BIGINT) AS events
    FROM spent WHERE wallet IS NOT NULL GROUP BY wallet
),
ranked AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY spent_wei DESC, wallet ASC) AS INTEGER) AS rank,
           wallet, spent_wei, events
    FROM totals
)
SELECT * FROM ranked WHERE rank <= 100
"""

WALLET_COHORT_REVENUE_SQL = "WITH " + _SPENT_CTE + """
, firsts AS (SELECT wallet, date_trunc('month', MIN(event_time)) AS cohort_month FROM spent WHERE wallet IS NOT NULL GROUP BY 1),
paid AS (SELECT f.cohort_month, date_trunc('month', s.event_time) AS month, s.wallet, s.spent_wei FROM spent s JOIN firsts f USING (wallet)),
active AS (SELECT DISTINCT cohort_month, month FROM paid)
SELECT a.cohort_month, CAST(date_diff('month', a.cohort_month, a.month) AS INTEGER) AS months_since,
       COUNT(DISTINCT p.wallet) FILTER (WHERE p.month = a.month) AS wallets,
       COUNT(DISTINCT p.wallet) AS cohort_size,
       CAST(COALESCE(SUM(p.spent_wei) FILTER (WHERE p.month = a.month), 0) AS DECIMAL(38,0)) AS spent_wei,
       CAST(COALESCE(SUM(p.spent_wei), 0) AS DECIMAL(38,0)) AS cumulative_wei,
       CAST(COALESCE(SUM(p.spent_wei), 0) AS DOUBLE) / 1e18 / COUNT(DISTINCT p.wallet) AS eth_per_wallet
FROM active a JOIN paid p ON p.cohort_month = a.cohort_month AND p.month <= a.month
GROUP BY a.cohort_month, a.month
"""

REGISTRATION_BURSTS_SQL = "WITH " + _EVENT_LOG_CTE + """
, sent AS (SELECT * FROM events WHERE kind = 'register' AND wallet IS NOT NULL),
spaced AS (SELECT *, LAG(event_time) OVER (PARTITION BY wallet ORDER BY event_time) AS previous FROM sent),
numbered AS (
    SELECT *, COUNT(*) FILTER (WHERE previous IS NULL OR event_time - previous > INTERVAL 1 DAY)
              OVER (PARTITION BY wallet ORDER BY event_time) AS burst
    FROM spaced
)
SELECT wallet, MIN(event_time) AS started_at, MAX(event_time) AS ended_at, COUNT(*) AS registrations,
       CAST(SUM(base_wei + premium_wei) AS DECIMAL(38,0)) AS cost_wei
FROM numbered GROUP BY wallet, burst HAVING COUNT(*) > 1
"""
