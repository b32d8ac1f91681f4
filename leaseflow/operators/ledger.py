"""Revenue according to the third-party accounting ledger.

The ledger has no row identity: identical lines are separate entries and
all count. Amounts are exact decimals and are summed as decimals, then
rounded half up once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseflow import config
from leaseflow.functions.columns import month_of, round_decimal_to_double


def revenue_lines(
    ledger: DataFrame,
    book: str = config.LEDGER_REVENUE_BOOK,
    accounts=tuple(config.LEDGER_ACCOUNT_CATEGORY),
) -> DataFrame:
    """Positive lines of one book on the revenue accounts.

    Negative reversals and zero lines are dropped, not netted.
    """
    return ledger.where(
        (F.col("ledger") == book) & F.col("account").isin(*accounts) & (F.col("amount") > 0)
    )


def _totals(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("amount").alias("_usd"),
        F.sum("token_amount").alias("_eth"),
    )


def ledger_revenue_per_month(ledger: DataFrame, book: str = config.LEDGER_REVENUE_BOOK) -> DataFrame:
    """Monthly registration and renewal revenue in USD and tokens."""
    category = F.col("account").cast("int")
    label = None
    for account, name in config.LEDGER_ACCOUNT_CATEGORY.items():
        cond = category == account
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    g = _totals(
        revenue_lines(ledger, book), month_of("period").alias("month"), label.alias("category")
    )
    return g.select(
        "month",
        "category",
        round_decimal_to_double("_usd", 2).alias("revenue_usd"),
        round_decimal_to_double("_eth", 6).alias("revenue_eth"),
    )


def ledger_revenue_by_account(ledger: DataFrame, book: str = config.LEDGER_REVENUE_BOOK) -> DataFrame:
    """Monthly revenue per revenue account code in USD and tokens."""
    g = _totals(revenue_lines(ledger, book), month_of("period").alias("month"), "account")
    return g.select(
        "month",
        "account",
        round_decimal_to_double("_usd", 2).alias("usd"),
        round_decimal_to_double("_eth", 6).alias("eth"),
    )


def ledger_usd_per_month(ledger: DataFrame, book: str) -> DataFrame:
    """Exact monthly USD of one book's revenue lines, rounded to cents."""
    g = revenue_lines(ledger, book).groupBy(month_of("period").alias("month")).agg(
        F.sum("amount").alias("_usd")
    )
    return g.select("month", round_decimal_to_double("_usd", 2).alias("ledger_usd"))


def ledger_dropped_entries_audit(
    ledger: DataFrame,
    book: str = config.LEDGER_REVENUE_BOOK,
    accounts=tuple(config.LEDGER_ACCOUNT_CATEGORY),
) -> DataFrame:
    """Per month: lines the revenue filter keeps, and what it drops."""
    rev = (F.col("ledger") == book) & F.col("account").isin(*accounts)
    rev = F.coalesce(rev, F.lit(False))
    g = ledger.groupBy(month_of("period").alias("month")).agg(
        F.count(F.when(rev, 1)).alias("_rev_lines"),
        F.count(F.when(rev & (F.col("amount") > 0), 1)).cast("long").alias("kept_lines"),
        F.count(F.when(rev & (F.col("amount") < 0), 1)).cast("long").alias("negative_lines"),
        F.sum(F.when(rev & (F.col("amount") < 0), F.col("amount"))).alias("_neg"),
        F.count(F.when(rev & (F.col("amount") == 0), 1)).cast("long").alias("zero_lines"),
        F.count(F.when(~rev, 1)).cast("long").alias("other_lines"),
    )
    return g.where(F.col("_rev_lines") > 0).select(
        "month",
        "kept_lines",
        "negative_lines",
        F.coalesce(round_decimal_to_double("_neg", 2), F.lit(0.0)).alias("negative_usd"),
        "zero_lines",
        "other_lines",
    )


# DuckDB SQL used by the tests to check these operators on the same tables.

_REVENUE_LINES = """
SELECT date_trunc('month', make_timestamp(epoch_us(period))) AS month, account, amount, token_amount
FROM ledger_entries WHERE ledger = '{book}' AND account IN (3211, 3212) AND amount > 0
"""

LEDGER_REVENUE_PER_MONTH_SQL = """
SELECT month, CASE account WHEN 3211 THEN 'Registration' WHEN 3212 THEN 'Renewal' END AS category,
       CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS revenue_usd,
       CAST(ROUND(SUM(token_amount), 6) AS DOUBLE) AS revenue_eth
FROM (""" + _REVENUE_LINES.format(book="REV") + """) GROUP BY 1, 2
"""

LEDGER_REVENUE_BY_ACCOUNT_SQL = """
SELECT month, account, CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS usd,
       CAST(ROUND(SUM(token_amount), 6) AS DOUBLE) AS eth
FROM (""" + _REVENUE_LINES.format(book="REV") + """) GROUP BY 1, 2
"""

LEDGER_USD_CTE = """
ledger_usd AS (
    SELECT month, CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS ledger_usd
    FROM (""" + _REVENUE_LINES.format(book="REV") + """) GROUP BY 1
),
cash_usd AS (
    SELECT month, CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS ledger_usd
    FROM (""" + _REVENUE_LINES.format(book="CASH") + """) GROUP BY 1
)
"""

LEDGER_DROPPED_ENTRIES_AUDIT_SQL = """
WITH lines AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(period))) AS month, amount,
           COALESCE(ledger = 'REV' AND account IN (3211, 3212), false) AS rev
    FROM ledger_entries
)
SELECT month,
       CAST(COUNT(*) FILTER (WHERE rev AND amount > 0) AS BIGINT) AS kept_lines,
       CAST(COUNT(*) FILTER (WHERE rev AND amount < 0) AS BIGINT) AS negative_lines,
       CAST(COALESCE(ROUND(SUM(amount) FILTER (WHERE rev AND amount < 0), 2), 0) AS DOUBLE) AS negative_usd,
       CAST(COUNT(*) FILTER (WHERE rev AND amount = 0) AS BIGINT) AS zero_lines,
       CAST(COUNT(*) FILTER (WHERE NOT rev) AS BIGINT) AS other_lines
FROM lines GROUP BY month HAVING COUNT(*) FILTER (WHERE rev) > 0
"""
