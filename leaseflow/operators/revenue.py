"""Cash-basis revenue in tokens and USD.

Payments are summed exactly in wei per month; the conversion to tokens and
USD happens once, on the monthly totals. Prices are reduced to one mean per
month before they meet the revenue, so the price join is between two tables
with one row per month.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaseflow import config
from leaseflow.functions.columns import (
    add_months,
    lit_ts,
    month_of,
    wei_to_token,
    wei_to_token_rounded,
)

from leaseflow.operators.events import EVENT_LOG_CTE as _EVENT_LOG_CTE
from leaseflow.operators.events import PAYMENTS_CTE as _PAYMENTS_CTE

WEI_COLUMNS = ["registration_wei", "premium_wei", "renewal_wei"]


def _zero_wei() -> F.Column:
    return F.lit(0).cast("decimal(38,0)")


def settlement_prices(
    prices: DataFrame,
    chain: str = config.PRICE_CHAIN,
    token: bytes = config.PRICE_TOKEN,
    since: _dt.datetime | None = config.PRICE_SINCE,
) -> DataFrame:
    """Distinct usable price rows of the settlement token, since ``since`` if given."""
    usable = prices.where(
        (F.col("blockchain") == chain) & (F.col("contract_address") == F.lit(token)) & F.col("price").isNotNull()
    )
    if since is not None:
        usable = usable.where(F.col("minute") >= lit_ts(since))
    return usable.dropDuplicates()


def monthly_avg_price(
    prices: DataFrame,
    chain: str = config.PRICE_CHAIN,
    token: bytes = config.PRICE_TOKEN,
    since: _dt.datetime = config.PRICE_SINCE,
) -> DataFrame:
    """Unweighted mean USD price of the settlement token per UTC month."""
    rows = settlement_prices(prices, chain, token, since)
    return rows.groupBy(month_of("minute").alias("month")).agg(
        F.avg("price").alias("avg_price_usd"),
        F.count(F.lit(1)).cast("long").alias("price_rows"),
    )


def category_sums(df: DataFrame, *keys, also: Sequence[F.Column] = ()) -> DataFrame:
    """Exact registration, premium and renewal wei per group, and other aggregates."""
    reg = F.col("kind") == config.KIND_REGISTER
    ren = F.col("kind") == config.KIND_RENEW
    return df.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(reg, F.col("base_wei"))), _zero_wei())
        .cast("decimal(38,0)")
        .alias("registration_wei"),
        F.coalesce(F.sum(F.when(reg, F.coalesce(F.col("premium_wei"), _zero_wei()))), _zero_wei())
        .cast("decimal(38,0)")
        .alias("premium_wei"),
        F.coalesce(F.sum(F.when(ren, F.col("base_wei"))), _zero_wei())
        .cast("decimal(38,0)")
        .alias("renewal_wei"),
        *also,
    )


def monthly_token_revenue(payments: DataFrame) -> DataFrame:
    """Exact registration, premium and renewal wei per UTC month.

    One aggregate with conditional sums replaces a join of per-category
    monthly totals; NULL curated costs add nothing.
    """
    return category_sums(payments, month_of("event_time").alias("month"))


def revenue_by_version(payments: DataFrame) -> DataFrame:
    """Exact monthly wei per controller version and category."""
    return category_sums(payments, month_of("event_time").alias("month"), "version")


def with_price(token_revenue: DataFrame, monthly_prices: DataFrame) -> DataFrame:
    """Monthly token revenue with the month's mean price (NULL if none).

    The price side has one row per calendar month, so its size is bounded
    by the time span and not by the data volume; it is broadcast.
    """
    p = monthly_prices.select("month", "avg_price_usd")
    return token_revenue.join(F.broadcast(p), "month", "left")


def usd_of_month() -> F.Column:
    """Total USD of a priced month: unrounded tokens times price, to cents."""
    tokens = wei_to_token("registration_wei") + wei_to_token("premium_wei") + wei_to_token("renewal_wei")
    return F.round(tokens * F.col("avg_price_usd"), 2)


def revenue_usd_by_category(token_revenue: DataFrame, monthly_prices: DataFrame) -> DataFrame:
    """Monthly revenue in tokens (rounded to 4) and USD (rounded to 2).

    USD is the unrounded token amount times the month's mean price; a month
    without a price keeps its token amounts and gets NULL USD.
    """
    j = with_price(token_revenue, monthly_prices)
    price = F.col("avg_price_usd")
    return j.select(
        "month",
        F.round(wei_to_token("registration_wei") * price, 2).alias("registration_usd"),
        F.round(wei_to_token("premium_wei") * price, 2).alias("premium_usd"),
        F.round(wei_to_token("renewal_wei") * price, 2).alias("renewal_usd"),
        usd_of_month().alias("total_usd"),
        wei_to_token_rounded("registration_wei", 4).alias("registration_eth"),
        wei_to_token_rounded("premium_wei", 4).alias("premium_eth"),
        wei_to_token_rounded("renewal_wei", 4).alias("renewal_eth"),
    )


def monthly_totals(token_revenue: DataFrame, monthly_prices: DataFrame) -> DataFrame:
    """Per month: exact total wei and total USD (as in ``revenue_usd_by_category``).

    One pass over the token revenue, so series built on both amounts don't
    join two copies of the same pipeline.
    """
    j = with_price(token_revenue, monthly_prices)
    return j.select("month", total_wei(j).alias("total_wei"), usd_of_month().alias("total_usd"))


def premium_proportion(events: DataFrame) -> DataFrame:
    """Monthly base and premium token amounts of version 4-5 registrations."""
    regs = events.where(
        (F.col("kind") == config.KIND_REGISTER) & F.col("version").isin(4, 5)
    )
    g = regs.groupBy(month_of("event_time").alias("month")).agg(
        F.sum("base_wei").alias("_base"),
        F.coalesce(F.sum(F.coalesce(F.col("premium_wei"), _zero_wei())), _zero_wei()).alias("_prem"),
    )
    return g.select(
        "month",
        wei_to_token("_base").alias("base_eth"),
        wei_to_token("_prem").alias("premium_eth"),
        (wei_to_token("_base") + wei_to_token("_prem")).alias("total_eth"),
    )


def referrer_revenue_per_month(registered_v5: DataFrame, renewed_v5: DataFrame) -> DataFrame:
    """Version-5 registration, premium and renewal revenue per referrer and
    month, exact in wei.

    Only version-5 controllers log a referrer, so the two version-5 tables
    are read directly. Copies of a log are dropped first (a shuffle spread evenly
    by transaction hash); the grouping on month and
    referrer then combines map-side, so a referrer behind a large share of
    all logs, such as the empty referrer, leaves one partial row per task
    before its shuffle. ``referrer`` is the lower-case 0x hex address, NULL
    where the log has none.
    """
    wei = "decimal(38,0)"
    regs = registered_v5.select(
        "evt_tx_hash",
        "evt_index",
        "evt_block_time",
        "referrer",
        F.col("baseCost").cast(wei).alias("_reg"),
        F.coalesce(F.col("premium"), F.lit(0)).cast(wei).alias("_prem"),
        _zero_wei().alias("_ren"),
        F.lit(1).alias("_is_reg"),
    )
    rens = renewed_v5.select(
        "evt_tx_hash",
        "evt_index",
        "evt_block_time",
        "referrer",
        _zero_wei().alias("_reg"),
        _zero_wei().alias("_prem"),
        F.col("cost").cast(wei).alias("_ren"),
        F.lit(0).alias("_is_reg"),
    )
    logs = regs.unionByName(rens).distinct()
    referrer = F.when(F.col("referrer").isNotNull(), F.concat(F.lit("0x"), F.lower(F.hex("referrer"))))
    g = logs.groupBy(month_of("evt_block_time").alias("month"), referrer.alias("referrer")).agg(
        F.sum("_is_reg").cast("long").alias("registrations"),
        F.sum(1 - F.col("_is_reg")).cast("long").alias("renewals"),
        F.sum("_reg").cast(wei).alias("registration_wei"),
        F.sum("_prem").cast(wei).alias("premium_wei"),
        F.sum("_ren").cast(wei).alias("renewal_wei"),
    )
    return g.withColumn(
        "total_wei",
        (F.col("registration_wei") + F.col("premium_wei") + F.col("renewal_wei")).cast(wei),
    )


def total_wei(token_revenue: DataFrame) -> F.Column:
    return (
        F.col("registration_wei") + F.col("premium_wei") + F.col("renewal_wei")
    ).cast("decimal(38,0)")


def cumulative_revenue(token_revenue: DataFrame, monthly_prices: DataFrame) -> DataFrame:
    """Running totals of revenue in tokens and USD over months.

    The running sums use a window over the monthly series only, one row per
    month whatever the data volume.
    """
    j = monthly_totals(token_revenue, monthly_prices)
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return j.select(
        "month",
        "total_wei",
        wei_to_token(F.sum("total_wei").over(w)).alias("cumulative_eth"),
        "total_usd",
        F.sum(F.coalesce(F.col("total_usd"), F.lit(0.0))).over(w).alias("cumulative_usd"),
    )


def revenue_growth_yoy(token_revenue: DataFrame, monthly_prices: DataFrame) -> DataFrame:
    """Year-over-year growth of monthly revenue in tokens and USD.

    The same month a year earlier is found with a range window over a month
    index (frame exactly 12 months back), so the monthly series is built once
    and not joined with a shifted copy of itself. Months may be missing; a
    month without one 12 months before gets NULL prior values.
    """
    cur = monthly_totals(token_revenue, monthly_prices).select(
        "month",
        wei_to_token(F.col("total_wei")).alias("total_eth"),
        "total_usd",
        (F.year("month") * 12 + F.month("month")).alias("_idx"),
    )
    year_back = Window.orderBy("_idx").rangeBetween(-12, -12)
    j = cur.select(
        "*",
        F.max("total_eth").over(year_back).alias("prior_eth"),
        F.max("total_usd").over(year_back).alias("prior_usd"),
    )

    def growth(now: str, before: str) -> F.Column:
        return F.when(
            F.col(before).isNotNull() & (F.col(before) != 0) & F.col(now).isNotNull(),
            F.lit(100.0) * (F.col(now) / F.col(before) - 1),
        )

    return j.select(
        "month",
        "total_eth",
        "prior_eth",
        growth("total_eth", "prior_eth").alias("eth_growth_pct"),
        "total_usd",
        "prior_usd",
        growth("total_usd", "prior_usd").alias("usd_growth_pct"),
    )


def revenue_change_drivers(payments: DataFrame, monthly_prices: DataFrame) -> DataFrame:
    """Why USD revenue changed from one month to the next.

    The change is split into that of the number of payments, that of the tokens paid
    each time and that of the token's price, each valued with the factors before it
    already changed, so that the three add up to the whole. One row per month that
    follows another with revenue; USD values are NULL without a price in both.
    """
    payment_count = F.count(F.lit(1)).alias("payments")
    tokens = category_sums(payments, month_of("event_time").alias("month"), also=[payment_count])
    now = with_price(tokens, monthly_prices).select(
        "month", "payments", wei_to_token(total_wei(tokens)).alias("tokens"), F.col("avg_price_usd").alias("price")
    )
    # One row per month, whatever the data volume.
    order = Window.orderBy("month")
    both = now.select("*", *[F.lag(c).over(order).alias(f"{c}_before") for c in now.columns])
    both = both.where(F.col("month_before") == add_months("month", -1))
    same_size = F.col("payments") * F.col("tokens_before") / F.col("payments_before")
    old_price = F.col("price_before") + 0 * F.col("price")  # NULL if either month has none
    return both.select(
        "month",
        (F.col("tokens") * F.col("price") - F.col("tokens_before") * F.col("price_before")).alias("change_usd"),
        ((same_size - F.col("tokens_before")) * old_price).alias("from_payments_usd"),
        ((F.col("tokens") - same_size) * old_price).alias("from_size_usd"),
        (F.col("tokens") * (F.col("price") - F.col("price_before"))).alias("from_price_usd"),
    )


def revenue_per_active_name(usd: DataFrame, active: DataFrame) -> DataFrame:
    """Monthly USD revenue divided by that month's active names."""
    j = usd.select("month", "total_usd").join(active.select("month", "cumulative_active"), "month")
    return j.select(
        "month",
        "total_usd",
        "cumulative_active",
        F.when(
            F.col("total_usd").isNotNull() & (F.col("cumulative_active") != 0),
            F.col("total_usd") / F.col("cumulative_active"),
        ).alias("usd_per_active"),
    )


def price_coverage_audit(payments: DataFrame, monthly_prices: DataFrame) -> DataFrame:
    """Revenue months and whether the settlement token has a price in each."""
    months = payments.select(month_of("event_time").alias("month")).distinct()
    j = months.join(F.broadcast(monthly_prices.select("month", "price_rows")), "month", "left")
    rows = F.coalesce(F.col("price_rows"), F.lit(0)).cast("long")
    return j.select("month", rows.alias("price_rows"), (rows > 0).alias("has_price"))


def approx_renewal_cost_quantiles(payments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile renewal cost per month.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/``accuracy``), so a month with very many renewals is never sorted in
    one task.
    """
    ren = payments.where((F.col("kind") == config.KIND_RENEW) & F.col("base_wei").isNotNull())
    cost = wei_to_token("base_wei")
    g = ren.groupBy(month_of("event_time").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("renewals"),
        F.percentile_approx(cost, [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "month",
        "renewals",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def revenue_cube(payments: DataFrame) -> DataFrame:
    """Payments by year, version and kind, with every subtotal and the grand total.

    ``by_year``, ``by_version`` and ``by_kind`` tell a subtotal over all values from a
    value that is unknown: both are NULL in the column itself.
    """
    fields = ["year", "version", "kind"]
    cube = payments.withColumn("year", F.year("event_time")).cube(*fields)
    sums = [F.coalesce(F.sum(c), _zero_wei()).cast("decimal(38,0)").alias(c) for c in ("base_wei", "premium_wei")]
    totals = cube.agg(*[(F.grouping(c) == 0).alias(f"by_{c}") for c in fields], F.count(F.lit(1)).alias("payments"), *sums)
    return totals.select(*[f"by_{c}" for c in fields], *fields, "payments", "base_wei", "premium_wei")


def gap_filled_revenue(token_revenue: DataFrame, monthly_prices: DataFrame) -> DataFrame:
    """Monthly USD revenue, with missing prices taken from the months around them.

    A missing price lies on the straight line between the nearest earlier and later
    one, by calendar months. All windows run over one row per month.
    """
    number = F.year("month") * 12 + F.month("month")
    price = F.struct(number.alias("at"), F.col("avg_price_usd").alias("usd"))
    months = token_revenue.join(F.broadcast(monthly_prices.select("month", "avg_price_usd")), "month", "full")
    order = Window.orderBy("month")
    known = F.when(F.col("avg_price_usd").isNotNull(), price)
    before = F.last(known, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first(known, ignorenulls=True).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    months = months.select("*", number.alias("at"), before.alias("before"), after.alias("after"))
    share = (F.col("at") - F.col("before.at")) / (F.col("after.at") - F.col("before.at"))
    between = F.col("before.usd") + (F.col("after.usd") - F.col("before.usd")) * share
    filled = F.col("avg_price_usd").isNull() & F.col("before").isNotNull() & F.col("after").isNotNull()
    months = months.withColumns({"filled": filled, "avg_price_usd": F.coalesce("avg_price_usd", F.when(filled, between))})
    usd = [F.round(wei_to_token(c) * F.col("avg_price_usd"), 2).alias(c.replace("wei", "usd")) for c in WEI_COLUMNS]
    return months.where(F.col("registration_wei").isNotNull()).select("month", "avg_price_usd", *usd, usd_of_month().alias("total_usd"), "filled")


# DuckDB SQL used by the tests to check these operators on the same tables.

PRICE_CTE = """
price_rows AS (
    SELECT DISTINCT * FROM token_prices
    WHERE blockchain = 'ethereum' AND contract_address = from_hex('28c7be11ed4525226b842d14c7a179c656fd3488')
      AND make_timestamp(epoch_us(minute)) >= TIMESTAMP '2019-05-01' AND price IS NOT NULL
),
prices AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(minute))) AS month,
           AVG(price) AS avg_price_usd, CAST(COUNT(*) AS BIGINT) AS price_rows
    FROM price_rows GROUP BY 1
)
"""

MONTHLY_AVG_PRICE_SQL = "WITH " + PRICE_CTE + " SELECT * FROM prices"

REVENUE_PART = """
token_revenue AS (
    SELECT date_trunc('month', event_time) AS month,
           CAST(COALESCE(SUM(base_wei) FILTER (WHERE kind = 'register'), 0) AS DECIMAL(38,0)) AS registration_wei,
           CAST(COALESCE(SUM(COALESCE(premium_wei, 0)) FILTER (WHERE kind = 'register'), 0) AS DECIMAL(38,0)) AS premium_wei,
           CAST(COALESCE(SUM(base_wei) FILTER (WHERE kind = 'renew'), 0) AS DECIMAL(38,0)) AS renewal_wei
    FROM payments GROUP BY 1
),
""" + PRICE_CTE + """,
usd AS (
    SELECT t.month,
           ROUND(CAST(t.registration_wei AS DOUBLE) / 1e18 * p.avg_price_usd, 2) AS registration_usd,
           ROUND(CAST(t.premium_wei AS DOUBLE) / 1e18 * p.avg_price_usd, 2) AS premium_usd,
           ROUND(CAST(t.renewal_wei AS DOUBLE) / 1e18 * p.avg_price_usd, 2) AS renewal_usd,
           ROUND((CAST(t.registration_wei AS DOUBLE) / 1e18 + CAST(t.premium_wei AS DOUBLE) / 1e18
                  + CAST(t.renewal_wei AS DOUBLE) / 1e18) * p.avg_price_usd, 2) AS total_usd,
           ((CAST(t.registration_wei AS HUGEINT) + 50000000000000) // 100000000000000) / 10000.0 AS registration_eth,
           ((CAST(t.premium_wei AS HUGEINT) + 50000000000000) // 100000000000000) / 10000.0 AS premium_eth,
           ((CAST(t.renewal_wei AS HUGEINT) + 50000000000000) // 100000000000000) / 10000.0 AS renewal_eth
    FROM token_revenue t LEFT JOIN prices p ON t.month = p.month
)
"""

_TOKEN_REVENUE_CTE = _PAYMENTS_CTE + "," + REVENUE_PART

MONTHLY_TOKEN_REVENUE_SQL = "WITH " + _TOKEN_REVENUE_CTE + " SELECT * FROM token_revenue"
REVENUE_USD_BY_CATEGORY_SQL = "WITH " + _TOKEN_REVENUE_CTE + " SELECT * FROM usd"

REVENUE_BY_VERSION_SQL = "WITH " + _PAYMENTS_CTE + """
SELECT date_trunc('month', event_time) AS month, version,
       CAST(COALESCE(SUM(base_wei) FILTER (WHERE kind = 'register'), 0) AS DECIMAL(38,0)) AS registration_wei,
       CAST(COALESCE(SUM(COALESCE(premium_wei, 0)) FILTER (WHERE kind = 'register'), 0) AS DECIMAL(38,0)) AS premium_wei,
       CAST(COALESCE(SUM(base_wei) FILTER (WHERE kind = 'renew'), 0) AS DECIMAL(38,0)) AS renewal_wei
FROM payments GROUP BY 1, 2
"""

PREMIUM_PROPORTION_SQL = "WITH " + _EVENT_LOG_CTE + """
SELECT date_trunc('month', event_time) AS month,
       CAST(SUM(base_wei) AS DOUBLE) / 1e18 AS base_eth,
       CAST(SUM(COALESCE(premium_wei, 0)) AS DOUBLE) / 1e18 AS premium_eth,
       CAST(SUM(base_wei) AS DOUBLE) / 1e18 + CAST(SUM(COALESCE(premium_wei, 0)) AS DOUBLE) / 1e18 AS total_eth
FROM events WHERE kind = 'register' AND version IN (4, 5) GROUP BY 1
"""

CUMULATIVE_REVENUE_SQL = "WITH " + _TOKEN_REVENUE_CTE + """
, totals AS (
    SELECT t.month, CAST(t.registration_wei + t.premium_wei + t.renewal_wei AS DECIMAL(38,0)) AS total_wei,
           u.total_usd
    FROM token_revenue t JOIN usd u ON t.month = u.month
)
SELECT month, total_wei,
       CAST(SUM(total_wei) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS DOUBLE) / 1e18 AS cumulative_eth,
       total_usd,
       SUM(COALESCE(total_usd, 0)) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS cumulative_usd
FROM totals
"""

REVENUE_GROWTH_YOY_SQL = "WITH " + _TOKEN_REVENUE_CTE + """
, cur AS (
    SELECT t.month,
           CAST(t.registration_wei + t.premium_wei + t.renewal_wei AS DOUBLE) / 1e18 AS total_eth,
           u.total_usd
    FROM token_revenue t JOIN usd u ON t.month = u.month
)
SELECT c.month, c.total_eth, p.total_eth AS prior_eth,
       CASE WHEN p.total_eth IS NOT NULL AND p.total_eth <> 0
            THEN 100.0 * (c.total_eth / p.total_eth - 1) END AS eth_growth_pct,
       c.total_usd, p.total_usd AS prior_usd,
       CASE WHEN c.total_usd IS NOT NULL AND p.total_usd IS NOT NULL AND p.total_usd <> 0
            THEN 100.0 * (c.total_usd / p.total_usd - 1) END AS usd_growth_pct
FROM cur c LEFT JOIN cur p ON p.month = c.month - INTERVAL 12 MONTH
"""

REVENUE_CHANGE_DRIVERS_SQL = "WITH " + _TOKEN_REVENUE_CTE + """
, counts AS (SELECT date_trunc('month', event_time) AS month, COUNT(*) AS n FROM payments GROUP BY 1),
factors AS (
    SELECT t.month, n, CAST(registration_wei + premium_wei + renewal_wei AS DOUBLE) / 1e18 / n AS size, avg_price_usd AS price
    FROM token_revenue t JOIN counts USING (month) LEFT JOIN prices p ON p.month = t.month
)
SELECT b.month, b.n * b.size * b.price - a.n * a.size * a.price AS change_usd,
       CASE WHEN b.price IS NOT NULL THEN (b.n - a.n) * a.size * a.price END AS from_payments_usd,
       CASE WHEN b.price IS NOT NULL THEN b.n * (b.size - a.size) * a.price END AS from_size_usd,
       b.n * b.size * (b.price - a.price) AS from_price_usd
FROM factors b JOIN factors a ON b.month = a.month + INTERVAL 1 MONTH
"""

PRICE_COVERAGE_AUDIT_SQL = "WITH " + _TOKEN_REVENUE_CTE + """
SELECT t.month, CAST(COALESCE(p.price_rows, 0) AS BIGINT) AS price_rows,
       COALESCE(p.price_rows, 0) > 0 AS has_price
FROM token_revenue t LEFT JOIN prices p ON t.month = p.month
"""

REFERRER_REVENUE_PER_MONTH_SQL = """
WITH logs AS (
    SELECT evt_tx_hash, evt_index, evt_block_time, referrer,
           CAST(baseCost AS DECIMAL(38,0)) AS reg, CAST(COALESCE(premium, 0) AS DECIMAL(38,0)) AS prem,
           CAST(0 AS DECIMAL(38,0)) AS ren, 1 AS is_reg
    FROM registered_v5
    UNION ALL
    SELECT evt_tx_hash, evt_index, evt_block_time, referrer,
           CAST(0 AS DECIMAL(38,0)), CAST(0 AS DECIMAL(38,0)), CAST(cost AS DECIMAL(38,0)), 0
    FROM renewed_v5
),
one AS (SELECT DISTINCT ON (evt_tx_hash, evt_index) * FROM logs)
SELECT date_trunc('month', make_timestamp(epoch_us(evt_block_time))) AS month,
       CASE WHEN referrer IS NOT NULL THEN '0x' || lower(hex(referrer)) END AS referrer,
       CAST(SUM(is_reg) AS BIGINT) AS registrations,
       CAST(SUM(1 - is_reg) AS BIGINT) AS renewals,
       CAST(SUM(reg) AS DECIMAL(38,0)) AS registration_wei,
       CAST(SUM(prem) AS DECIMAL(38,0)) AS premium_wei,
       CAST(SUM(ren) AS DECIMAL(38,0)) AS renewal_wei,
       CAST(SUM(reg) + SUM(prem) + SUM(ren) AS DECIMAL(38,0)) AS total_wei
FROM one GROUP BY 1, 2
"""

REVENUE_CUBE_SQL = "WITH " + _PAYMENTS_CTE + " " + " UNION ALL ".join(
    f"""
SELECT {y} AS by_year, {v} AS by_version, {k} AS by_kind,
       {"year(event_time)" if y else "NULL"} AS year, {"version" if v else "NULL"} AS version, {"kind" if k else "NULL"} AS kind,
       COUNT(*) AS payments, CAST(COALESCE(SUM(base_wei), 0) AS DECIMAL(38,0)) AS base_wei,
       CAST(COALESCE(SUM(premium_wei), 0) AS DECIMAL(38,0)) AS premium_wei
FROM payments GROUP BY ALL"""
    for y in (True, False) for v in (True, False) for k in (True, False)
)

GAP_FILLED_REVENUE_SQL = "WITH " + _TOKEN_REVENUE_CTE + """
, around AS (
    SELECT r.*, p.avg_price_usd AS own,
           (SELECT MAX(month) FROM prices WHERE month < r.month) AS earlier, (SELECT MIN(month) FROM prices WHERE month > r.month) AS later
    FROM token_revenue r LEFT JOIN prices p ON p.month = r.month
),
priced AS (
    SELECT a.*, COALESCE(own, e.avg_price_usd + (l.avg_price_usd - e.avg_price_usd)
               * date_diff('month', earlier, a.month) / date_diff('month', earlier, later)) AS usd
    FROM around a LEFT JOIN prices e ON e.month = earlier LEFT JOIN prices l ON l.month = later
)
SELECT month, usd AS avg_price_usd, round(registration_wei / 1e18 * usd, 2) AS registration_usd,
       round(premium_wei / 1e18 * usd, 2) AS premium_usd, round(renewal_wei / 1e18 * usd, 2) AS renewal_usd,
       round((registration_wei / 1e18 + premium_wei / 1e18 + renewal_wei / 1e18) * usd, 2) AS total_usd,
       own IS NULL AND usd IS NOT NULL AS filled
FROM priced
"""
