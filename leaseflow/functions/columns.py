"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so that they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from leaseflow import config


# Epoch seconds of the first and last moment of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def lit_ts(value: _dt.datetime) -> Column:
    """A timestamp literal for an aware datetime (naive values are read as UTC)."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=config.UTC)
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def month_of(col: Column | str) -> Column:
    """Start of the UTC month of a timestamp (the session runs in UTC)."""
    return F.date_trunc("month", _c(col))


def from_epoch(col: Column | str) -> Column:
    """Epoch seconds (any numeric type, decimals included) to a timestamp.

    NULL beyond the years 1 to 9999, so that one absurd value doesn't stop a query.
    """
    return F.when(_c(col).between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(_c(col)))


def add_days(col: Column | str, days: int) -> Column:
    """Adds an exact number of 24-hour days, never a calendar shift."""
    return _c(col) + F.make_dt_interval(F.lit(days))


def add_months(col: Column | str, months: int) -> Column:
    """Adds whole calendar months and keeps the timestamp type."""
    return _c(col) + F.make_ym_interval(F.lit(0), F.lit(months))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional days from ``earlier`` to ``later``."""
    seconds = F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))
    return seconds.cast("double") / 86_400_000_000.0


def wei_to_token(col: Column | str) -> Column:
    """Exact wei amount as a double number of whole tokens, unrounded."""
    return _c(col).cast("double") / float(config.WEI_PER_TOKEN)


def wei_to_token_rounded(col: Column | str, places: int) -> Column:
    """Wei to tokens rounded half away from zero to ``places`` decimals.

    The rounding is done on the integer amount so that it happens exactly
    once; dividing the decimal first would round it twice.
    """
    unit = 10 ** (18 - places)
    c = _c(col).cast("decimal(38,0)")
    mag = F.abs(c) + F.lit(unit // 2)
    steps = exact_div(mag, unit)
    signed = F.when(c >= 0, steps).otherwise(-steps)
    return signed.cast("double") / float(10**places)


def exact_div(numerator: Column, divisor: int) -> Column:
    """Floor division of a non-negative integral column by a positive constant.

    Subtracting the remainder first makes the decimal quotient an exact
    integer, so no intermediate rounding can creep in.
    """
    d = F.lit(divisor).cast("decimal(38,0)")
    whole = (numerator - F.pmod(numerator, d)).cast("decimal(38,0)")
    return (whole / d).cast("decimal(38,0)")


def pct_half_up(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``100 * part / whole`` for non-negative integers, rounded half up.

    Computed in integers so that Spark and other engines agree; NULL when
    ``whole`` is zero or NULL.
    """
    p = _c(part).cast("decimal(38,0)")
    w = _c(whole).cast("decimal(38,0)")
    scale = 10**places
    num = F.lit(2 * 100 * scale).cast("decimal(38,0)") * p + w
    den = F.lit(2).cast("decimal(38,0)") * w
    q = (num - F.pmod(num, den)) / den
    return F.when(w > 0, q.cast("decimal(38,0)").cast("double") / float(scale))


def pct(part: Column | str, whole: Column | str) -> Column:
    """Unrounded percentage; NULL when the denominator is zero or NULL."""
    return F.try_divide(F.lit(100.0) * _c(part).cast("double"), _c(whole).cast("double"))


def action_category(kind: Column | str, premium_wei: Column | str) -> Column:
    """'Renewal' for renewals, 'Premium' for registrations paying a premium,
    otherwise 'Registration' (a NULL premium counts as none)."""
    return (
        F.when(_c(kind) == config.KIND_RENEW, F.lit(config.RENEWAL))
        .when(F.coalesce(_c(premium_wei), F.lit(0)) > 0, F.lit(config.PREMIUM))
        .otherwise(F.lit(config.REGISTRATION))
    )


def tenure_bucket(renewals: Column | str) -> Column:
    """Bucket label for the number of renewals inside a lease interval."""
    n = _c(renewals)
    b0, b1, b2, b3 = config.TENURE_BUCKETS
    return (
        F.when(n <= 0, F.lit(b0))
        .when(n == 1, F.lit(b1))
        .when(n == 2, F.lit(b2))
        .otherwise(F.lit(b3))
    )


def round_decimal_to_double(col: Column | str, places: int) -> Column:
    """Rounds an exact decimal half up and returns it as a double."""
    return F.round(_c(col), places).cast("double")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
