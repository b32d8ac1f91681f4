"""Payments seen by the name, the lease time and the price they belong to.

Works on the payment rows of ``splice_corrections``: revenue by length of the
name, revenue at the token price of each payment's own moment, and revenue
spread over the lease time that each payment buys.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaseflow import config
from leaseflow.functions.columns import add_days, add_months, days_between, lit_ts, month_of, wei_to_token
from leaseflow.operators.events import EVENT_ORDER, LEASE_PAYMENTS_CTE
from leaseflow.operators.lifecycle import LIFECYCLE_CTE, flag_interval_starts
from leaseflow.operators.revenue import PRICE_CTE, REVENUE_PART, WEI_COLUMNS, category_sums, usd_of_month, with_price
from leaseflow.session import write_scratch
from leaseflow.sources.schemas import EVENT_TABLES

WEI = "decimal(38,0)"


def name_lengths(event_tables: dict[str, DataFrame]) -> DataFrame:
    """The length in code points of every stored text of a name."""
    texts = [
        df.select(F.col(EVENT_TABLES[table][1]).alias("name_id"), F.length("name").alias("name_length"))
        for table, df in event_tables.items()
    ]
    return reduce(DataFrame.unionByName, texts).where(F.col("name_length").isNotNull())


def revenue_by_name_length(payments: DataFrame, lengths: DataFrame) -> DataFrame:
    """Names, payments and exact revenue per length of the name, over all time.

    A name has the smallest length among its texts, whichever log holds them,
    and NULL without any. Payments and lengths meet in one grouping by name
    instead of a join, so each input task sends one row per name.
    """
    is_kind = {kind: (F.col("kind") == kind).cast("long") for kind in (config.KIND_REGISTER, config.KIND_RENEW)}
    paid = payments.select(
        "name_id",
        "kind",
        "base_wei",
        "premium_wei",
        is_kind[config.KIND_REGISTER].alias("registrations"),
        is_kind[config.KIND_RENEW].alias("renewals"),
    )
    counts = [F.sum(c).alias(c) for c in ("registrations", "renewals")]
    seen = paid.unionByName(lengths, allowMissingColumns=True)
    names = category_sums(seen, "name_id", also=[F.min("name_length").alias("name_length"), *counts])
    names = names.where(F.col("registrations") + F.col("renewals") > 0)
    return names.groupBy("name_length").agg(
        F.count("name_id").alias("names"), *counts, *[F.sum(c).cast(WEI).alias(c) for c in WEI_COLUMNS]
    )


def spot_price_revenue(payments: DataFrame, quotes: DataFrame, monthly_prices: DataFrame) -> DataFrame:
    """Monthly USD revenue at each payment's spot price, next to that at mean prices.

    ``quotes`` are the price rows of the settlement token. A payment's spot
    price is that of the latest minute at or before it, however old. Payments
    are first summed per moment, so what meets the prices grows with the time
    span, and a day with most of the payments is no larger than others. Within a day
    a window finds the latest price; the last price of earlier days serves
    where the day has none yet.
    """
    moments = write_scratch(
        category_sums(payments, "event_time", also=[F.count(F.lit(1)).alias("payments")]), "payment-moments"
    )
    day = F.to_date("at").alias("day")
    quote = F.struct("minute", "price").alias("quote")
    ticks = (
        moments.withColumnRenamed("event_time", "at")
        .unionByName(quotes.select(F.col("minute").alias("at"), quote), allowMissingColumns=True)
        .select("*", day)
    )
    # One row per calendar day.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    closing = ticks.groupBy("day").agg(F.max("quote").alias("quote"))
    opening = closing.select("day", F.max("quote").over(earlier).alias("opening"))
    so_far = F.max("quote").over(Window.partitionBy("day").orderBy("at"))
    priced = (
        ticks.withColumn("quote", so_far)
        .where(F.col("payments").isNotNull())
        .join(F.broadcast(opening), "day")
        .withColumn("quote", F.coalesce("quote", "opening"))
    )
    tokens = reduce(Column.__add__, [wei_to_token(c) for c in WEI_COLUMNS])
    age_hours = (F.unix_micros("at") - F.unix_micros("quote.minute")) / F.lit(3_600_000_000)
    monthly = priced.groupBy(month_of("at").alias("month")).agg(
        F.sum("payments").alias("payments"),
        F.sum(F.when(F.col("quote").isNull(), F.col("payments")).otherwise(0)).alias("unpriced_payments"),
        F.sum(tokens * F.col("quote.price")).alias("spot_usd"),
        F.max(age_hours).alias("oldest_price_hours"),
        *[F.sum(c).cast(WEI).alias(c) for c in WEI_COLUMNS],
    )
    return with_price(monthly, monthly_prices).withColumn("average_usd", usd_of_month()).select(
        "month",
        "payments",
        "unpriced_payments",
        "spot_usd",
        "oldest_price_hours",
        "average_usd",
        F.try_divide(100 * F.col("spot_usd"), F.col("average_usd")).alias("spot_pct"),
    )


def _earned(moment: Column) -> Column:
    """Whole wei of ``amount`` earned from ``start`` to a moment up to ``expires_at``.

    The amount is split into a multiple of the term and a rest, so that no
    product exceeds 38 digits; each quotient is exact.
    """
    term = (F.unix_micros("expires_at") - F.unix_micros("start")).cast("decimal(18,0)")
    gone = (F.unix_micros(moment) - F.unix_micros("start")).cast("decimal(18,0)")
    rest = F.col("amount") % term
    part = (rest * gone).cast(WEI)
    return (((F.col("amount") - rest) / term).cast(WEI) * gone + (part - part % term) / term).cast(WEI)


def accrual_revenue_schedule(payments: DataFrame) -> DataFrame:
    """Revenue earned per month and the deferred balance, as an accrual ledger books them.

    Each payment is spread over the time it buys: from its event, or from the
    greatest expiry already paid for if that is later, to its own expiry. Earned
    amounts are rounded down to whole wei per payment at every month's end, so
    that they add up to the payment. A payment that buys no time is earned at
    once.
    """
    window = Window.partitionBy("name_id").orderBy(*EVENT_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(WEI)
    paid = payments.select(
        "event_time",
        "expires_at",
        "kind",
        (F.coalesce("base_wei", zero) + F.coalesce("premium_wei", zero)).cast(WEI).alias("amount"),
        F.greatest("event_time", F.max("expires_at").over(window)).alias("start"),
    )
    booked = month_of("event_time").alias("month")
    spread = F.col("expires_at") > F.col("start")
    at_once = paid.select(
        booked, "kind", F.col("amount").alias("billed"), F.when(spread, zero).otherwise(F.col("amount")).alias("earned")
    )
    last = month_of(F.col("expires_at") - F.expr("INTERVAL 1 MICROSECOND"))
    months = F.sequence(month_of("start"), last, F.expr("INTERVAL 1 MONTH"))
    over_time = paid.where(spread).select("*", F.explode(months).alias("month"))
    by_end = _earned(F.least(add_months("month", 1), F.col("expires_at")))
    by_start = _earned(F.greatest("month", "start"))
    over_time = over_time.select("month", "kind", zero.alias("billed"), (by_end - by_start).cast(WEI).alias("earned"))

    def total(column: str, kind: str | None = None) -> Column:
        value = F.col(column) if kind is None else F.when(F.col("kind") == kind, F.col(column)).otherwise(zero)
        return F.sum(value).cast(WEI)

    monthly = at_once.unionByName(over_time).groupBy("month").agg(
        total("billed").alias("billed_wei"),
        total("earned", config.KIND_REGISTER).alias("earned_registration_wei"),
        total("earned", config.KIND_RENEW).alias("earned_renewal_wei"),
    )
    # One row per month.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.col("billed_wei") - F.col("earned_registration_wei") - F.col("earned_renewal_wei")
    return monthly.withColumn("deferred_wei", F.sum(left.cast(WEI)).over(so_far).cast(WEI))


def lease_yearly_costs(
    events: DataFrame, as_of: _dt.datetime = config.DEFAULT_AS_OF, grace_days: int = config.GRACE_DAYS
) -> DataFrame:
    """What each live lease last cost per year, in tokens and without premiums.

    Reads the log with curated costs. An event extends its lease from the greatest
    expiry so far to its own expiry. The last event with a known cost that
    extends the lease counts; without one the lease costs 0.
    """
    flagged = flag_interval_starts(events, as_of, grace_days)
    lease = Window.partitionBy("name_id", "interval_id").orderBy(*EVENT_ORDER)
    before = F.max("expires_at").over(lease.rowsBetween(Window.unboundedPreceding, -1))
    extension = days_between("expires_at", F.coalesce(before, "event_time"))
    cost = F.when(F.col("corrected"), F.col("curated_cost")).otherwise(F.col("base_wei"))
    yearly = flagged.withColumn("extension", extension).withColumn(
        "yearly", F.when(F.col("extension") > 0, wei_to_token(cost) * 365 / F.col("extension"))
    )
    place = F.when(F.col("yearly").isNotNull(), F.struct(*EVENT_ORDER))
    return (
        yearly.groupBy("name_id", "interval_id")
        .agg(
            F.max("expires_at").alias("end_time"),
            F.coalesce(F.max_by("yearly", place), F.lit(0.0)).alias("yearly_cost_eth"),
        )
        .where(F.col("end_time") > lit_ts(as_of))
        .drop("interval_id")
    )


def renewal_revenue_forecast(yearly_costs: DataFrame, propensity: DataFrame) -> DataFrame:
    """Token revenue per month of expiry if all live leases renew for a year, and
    if each does so with its predicted probability."""
    leases = yearly_costs.join(propensity.select("name_id", "renewal_probability"), "name_id")
    cost = F.col("yearly_cost_eth")
    return leases.groupBy(month_of("end_time").alias("expiry_month")).agg(
        F.count(F.lit(1)).alias("leases"),
        F.sum(cost).alias("full_eth"),
        F.sum(cost * F.col("renewal_probability")).alias("expected_eth"),
    )


def premium_half_life(
    registrations: DataFrame, intervals: DataFrame, monthly_prices: DataFrame, grace_days: int = config.GRACE_DAYS
) -> DataFrame:
    """How fast the USD premium of released names falls, per controller version.

    Fits a straight line to the base-2 logarithm of the premium over the days since the
    release. Registrations in months without a positive price are left out.
    """
    previous = F.lag("end_time").over(Window.partitionBy("name_id").orderBy("interval_id"))
    starts = intervals.select("name_id", F.col("start_time").alias("event_time"), add_days(previous, grace_days).alias("released_at"))
    paid = registrations.where((F.col("kind") == config.KIND_REGISTER) & (F.col("premium_wei") > 0))
    paid = paid.join(starts.where("released_at is not null"), ["name_id", "event_time"])
    # One row per calendar month.
    priced = paid.withColumn("month", month_of("event_time")).join(F.broadcast(monthly_prices.where("avg_price_usd > 0")), "month")
    usd = F.log2(wei_to_token("premium_wei") * F.col("avg_price_usd"))
    points = priced.select("version", usd.alias("usd"), days_between("event_time", "released_at").alias("days"))
    fits = points.groupBy("version").agg(
        F.count(F.lit(1)).alias("registrations"), F.regr_slope("usd", "days").alias("slope"), F.regr_intercept("usd", "days").alias("start")
    )
    falls = F.col("slope") < 0
    return fits.select(
        "version",
        "registrations",
        F.when(falls, -1 / F.col("slope")).alias("half_life_days"),
        F.when(falls, F.pow(F.lit(2.0), F.col("start"))).alias("start_usd"),
    )


# DuckDB SQL used by the tests to check these operators on the same tables.

REVENUE_BY_NAME_LENGTH_SQL = "WITH " + LEASE_PAYMENTS_CTE + """,
texts AS (
    SELECT label AS name_id, name FROM registered_legacy UNION ALL SELECT label, name FROM registered_v4
    UNION ALL SELECT labelhash, name FROM registered_v5 UNION ALL SELECT label, name FROM renewed_legacy
    UNION ALL SELECT labelhash, name FROM renewed_v5
),
lengths AS (SELECT name_id, MIN(length(name)) AS name_length FROM texts WHERE name IS NOT NULL GROUP BY 1)
SELECT CAST(l.name_length AS INTEGER) AS name_length, COUNT(DISTINCT p.name_id) AS names,
       COUNT(*) FILTER (WHERE kind = 'register') AS registrations, COUNT(*) FILTER (WHERE kind = 'renew') AS renewals,
       CAST(COALESCE(SUM(base_wei) FILTER (WHERE kind = 'register'), 0) AS DECIMAL(38,0)) AS registration_wei,
       CAST(COALESCE(SUM(premium_wei) FILTER (WHERE kind = 'register'), 0) AS DECIMAL(38,0)) AS premium_wei,
       CAST(COALESCE(SUM(base_wei) FILTER (WHERE kind = 'renew'), 0) AS DECIMAL(38,0)) AS renewal_wei
FROM lease_payments p LEFT JOIN lengths l USING (name_id) GROUP BY 1
"""

SPOT_PRICE_REVENUE_SQL = "WITH " + LEASE_PAYMENTS_CTE + "," + REVENUE_PART + """,
quotes AS (
    SELECT DISTINCT make_timestamp(epoch_us(minute)) AS minute, price FROM token_prices
    WHERE blockchain = 'ethereum' AND contract_address = from_hex('28c7be11ed4525226b842d14c7a179c656fd3488')
      AND price IS NOT NULL
),
spot AS (
    SELECT date_trunc('month', p.event_time) AS month, COUNT(*) AS payments,
           COUNT(*) FILTER (WHERE q.minute IS NULL) AS unpriced_payments,
           SUM((COALESCE(base_wei, 0) + COALESCE(premium_wei, 0))::DOUBLE / 1e18 * q.price) AS spot_usd,
           MAX((epoch_us(p.event_time) - epoch_us(q.minute)) / 3.6e9) AS oldest_price_hours
    FROM payments p ASOF LEFT JOIN quotes q ON p.event_time >= q.minute GROUP BY 1
)
SELECT s.*, u.total_usd AS average_usd, 100 * spot_usd / NULLIF(u.total_usd, 0) AS spot_pct
FROM spot s LEFT JOIN usd u USING (month)
"""

ACCRUAL_REVENUE_SCHEDULE_SQL = "WITH " + LEASE_PAYMENTS_CTE + """,
spans AS (
    SELECT kind, event_time, (COALESCE(base_wei, 0) + COALESCE(premium_wei, 0))::HUGEINT AS amount,
           epoch_us(expires_at) AS until,
           epoch_us(GREATEST(event_time, MAX(expires_at) OVER (
               PARTITION BY name_id ORDER BY event_time, expires_at, evt_tx_hash, evt_index
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) AS since
    FROM lease_payments
),
months AS (
    SELECT m AS month, epoch_us(m + INTERVAL 1 MONTH) AS month_end
    FROM (SELECT UNNEST(generate_series(date_trunc('month', MIN(event_time)),
                                        make_timestamp(MAX(GREATEST(until, epoch_us(event_time)))), INTERVAL 1 MONTH)) AS m
          FROM spans)
),
totals AS (
    SELECT month, kind,
           SUM(CASE WHEN date_trunc('month', event_time) = month THEN amount ELSE 0 END) AS billed,
           SUM(CASE WHEN epoch_us(event_time) < month_end THEN amount ELSE 0 END) AS all_billed,
           SUM(CASE WHEN until <= since THEN CASE WHEN epoch_us(event_time) < month_end THEN amount ELSE 0 END
                    WHEN month_end <= since THEN 0 WHEN month_end >= until THEN amount
                    ELSE amount * (month_end - since) // (until - since) END) AS all_earned,
           BOOL_OR(date_trunc('month', event_time) = month
                   OR (until > since AND since < month_end AND until > epoch_us(month))) AS present
    FROM months CROSS JOIN spans GROUP BY 1, 2
),
steps AS (
    SELECT *, all_earned - COALESCE(LAG(all_earned) OVER (PARTITION BY kind ORDER BY month), 0) AS earned FROM totals
)
SELECT month, CAST(SUM(billed) AS DECIMAL(38,0)) AS billed_wei,
       CAST(COALESCE(SUM(earned) FILTER (WHERE kind = 'register'), 0) AS DECIMAL(38,0)) AS earned_registration_wei,
       CAST(COALESCE(SUM(earned) FILTER (WHERE kind = 'renew'), 0) AS DECIMAL(38,0)) AS earned_renewal_wei,
       CAST(SUM(all_billed - all_earned) AS DECIMAL(38,0)) AS deferred_wei
FROM steps GROUP BY month HAVING BOOL_OR(present)
"""

LEASE_YEARLY_COSTS_SQL = "WITH " + LIFECYCLE_CTE + """,
curated AS (SELECT DISTINCT evt_tx_hash, evt_index, cost FROM renewed_v4_curated
            WHERE evt_block_time >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND evt_block_time < TIMESTAMPTZ '2025-10-01 00:00:00+00'),
costs AS (
    SELECT m.*, epoch_us(m.expires_at) - epoch_us(COALESCE(MAX(m.expires_at) OVER (
                    PARTITION BY m.name_id, m.interval_id ORDER BY m.event_time, m.expires_at, m.evt_tx_hash, m.evt_index
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), m.event_time)) AS extension,
           CASE WHEN m.kind = 'renew' AND m.version = 4 AND m.event_time >= TIMESTAMP '2024-12-01'
                     AND m.event_time < TIMESTAMP '2025-10-01' THEN c.cost ELSE m.base_wei END AS cost
    FROM member m LEFT JOIN curated c USING (evt_tx_hash, evt_index)
),
latest AS (
    SELECT DISTINCT ON (name_id, interval_id) name_id, interval_id, cost::DOUBLE / 1e18 * (365 * 86400e6 / extension) AS yearly
    FROM costs WHERE cost IS NOT NULL AND extension > 0
    ORDER BY name_id, interval_id, event_time DESC, expires_at DESC, evt_tx_hash DESC, evt_index DESC
)
SELECT name_id, end_time, COALESCE(yearly, 0) AS yearly_cost_eth FROM live LEFT JOIN latest USING (name_id, interval_id)
"""

PREMIUM_HALF_LIFE_SQL = "WITH " + LIFECYCLE_CTE + "," + PRICE_CTE + f"""
, released AS (
    SELECT i.name_id, i.start_time, p.end_time + INTERVAL 90 DAY AS released_at
    FROM intervals i JOIN intervals p ON p.name_id = i.name_id AND p.interval_id = i.interval_id - 1
),
points AS (
    SELECT e.version, (epoch_us(e.event_time) - epoch_us(released_at)) / 86400e6 AS days, log2(premium_wei / 1e18 * avg_price_usd) AS usd
    FROM events e JOIN released r ON r.name_id = e.name_id AND r.start_time = e.event_time
    JOIN prices ON month = date_trunc('month', e.event_time)
    WHERE kind = 'register' AND premium_wei > 0 AND avg_price_usd > 0
)
SELECT version, COUNT(*) AS registrations, CASE WHEN regr_slope(usd, days) < 0 THEN -1 / regr_slope(usd, days) END AS half_life_days,
       CASE WHEN regr_slope(usd, days) < 0 THEN 2 ** regr_intercept(usd, days) END AS start_usd
FROM points GROUP BY version
"""
