"""Renewal propensity: learn which terms get renewed, score live leases.

Every scored term (see ``score_terms``) is a labelled example. Features use
only what is known at the term's event time: the kind and controller
version of the event, how far ahead it was paid, the lease's renewals so
far, how many leases the name had before, whether a premium was paid, the
cost, the gap since the name's previous event and the calendar month of the
expiry. A logistic regression (Spark MLlib, trained with distributed
gradient aggregation) maps them to a probability.

Training terms expired before ``as_of - 455 days``; terms expiring in the
following year (up to ``as_of - grace``) are held out to measure log loss
against a constant predictor.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseflow import config
from leaseflow.functions.columns import add_days, days_between, lit_ts, month_of
from leaseflow.operators.events import name_scan
from leaseflow.operators.lifecycle import events_until, flag_starts_in
from leaseflow.session import write_scratch

HOLDOUT_DAYS = 365

#: Regularisation to choose from.
STRENGTHS = (1e-3, 1e-2, 1e-1, 1e6)

VERSIONS = range(1, 6)


def _is_any(column: str, values: range) -> list[Column]:
    """One 0/1 feature per value; an unknown value leaves all of them 0."""
    return [F.coalesce((F.expr(column) == value).cast("double"), F.lit(0.0)) for value in values]


def term_features(
    events: DataFrame,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
    grace_days: int = config.GRACE_DAYS,
) -> DataFrame:
    """Every event up to ``as_of`` with its ``features``, its label when scored,
    and whether it is the last event of its lease interval.

    All features are computed in the name's window, in the same shuffle as
    the interval numbering.
    """
    ev = name_scan(
        flag_starts_in(events_until(events, as_of), grace_days),
        [
            ("next_event_time", "lead", "event_time"),
            ("_prev_time", "lag", "event_time"),
            ("_next_interval", "lead", "interval_id"),
        ],
    )
    renewed = F.col("next_event_time").isNotNull() & (
        F.col("next_event_time") <= add_days("expires_at", grace_days)
    )
    term_days = F.greatest(days_between("expires_at", "event_time"), F.lit(0.0))
    gap = F.coalesce(days_between("event_time", "_prev_time"), F.lit(0.0))
    cost_eth = F.coalesce(F.col("base_wei"), F.lit(0)).cast("double") / float(config.WEI_PER_TOKEN)
    features = [
        (F.col("kind") == config.KIND_RENEW).cast("double"),
        *_is_any("version", VERSIONS),
        *_is_any("month(expires_at)", range(1, 13)),
        F.log1p(term_days),
        F.col("tenure").cast("double"),
        (F.col("interval_id") - 1).cast("double"),  # leases the name had before
        (F.coalesce(F.col("premium_wei"), F.lit(0)) > 0).cast("double"),
        F.log1p(cost_eth),
        F.log1p(gap),
        F.col("_prev_time").isNull().cast("double"),
    ]
    return ev.select(
        "name_id",
        "interval_id",
        "expires_at",
        F.array(*features).alias("features"),
        F.when(renewed, 1.0).otherwise(0.0).alias("label"),
        (F.col("_next_interval").isNull() | (F.col("_next_interval") != F.col("interval_id"))).alias(
            "last_in_interval"
        ),
    )


def split_terms(
    features: DataFrame, as_of: _dt.datetime = config.DEFAULT_AS_OF, grace_days: int = config.GRACE_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Training terms (expired before as_of - grace - 365 days) and held-out
    terms (expiring in the year after that, grace closed)."""
    closed = add_days(lit_ts(as_of), -grace_days)
    cut = add_days(lit_ts(as_of), -(grace_days + HOLDOUT_DAYS))
    train = features.where(F.col("expires_at") < cut)
    held = features.where((F.col("expires_at") >= cut) & (F.col("expires_at") < closed))
    return train, held


def _fit(train: DataFrame, strength: float) -> LogisticRegressionModel:
    return LogisticRegression(maxIter=100, regParam=strength).fit(
        train.select(array_to_vector("features").alias("features"), "label")
    )


def fit_renewal_model(train: DataFrame) -> LogisticRegressionModel:
    """Fits a logistic regression, regularised as much as the data need.

    The strength is the one that predicts the last year of the training terms best from
    those before. The greatest one leaves nothing but the constant rate, which is
    the better model where there are few terms.
    """
    last = F.date_sub(F.lit(train.agg(F.max("expires_at")).first()[0]), HOLDOUT_DAYS)
    early, late = train.where(F.col("expires_at") < last), train.where(F.col("expires_at") >= last)
    if early.isEmpty():
        return _fit(train, STRENGTHS[-1])
    losses = {x: predict(_fit(early, x), late).agg(log_loss("renewal_probability")).first()[0] for x in STRENGTHS}
    return _fit(train, min(losses, key=losses.get))


def predict(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Adds ``renewal_probability`` (probability of label 1) to ``df``."""
    scored = model.transform(df.withColumn("features", array_to_vector("features")))
    return scored.withColumn("renewal_probability", vector_to_array("probability")[1])


def log_loss(prob: str, label: str = "label") -> F.Column:
    """Mean binary log loss, with probabilities clipped away from 0 and 1."""
    p = F.least(F.greatest(F.col(prob), F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col(label)
    return F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))


def renewal_scores(
    events: DataFrame, as_of: _dt.datetime = config.DEFAULT_AS_OF, grace_days: int = config.GRACE_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Scores of the live leases and an evaluation of the model that made them.

    The scores have one row per live lease: name_id, end_time and the predicted
    probability that its current term, which is that of its last event, is renewed. The
    evaluation is one row with the held-out log loss of the model next to that
    of the constant training rate.
    """
    feats = write_scratch(term_features(events, as_of, grace_days), "term-features")
    train, held = split_terms(feats, as_of, grace_days)
    model = fit_renewal_model(train)
    rate = F.lit(train.agg(F.avg("label")).first()[0])
    evaluation = (
        predict(model, held)
        .withColumn("constant", rate)
        .agg(
            F.count(F.lit(1)).cast("long").alias("heldout_terms"),
            log_loss("renewal_probability").alias("model_log_loss"),
            log_loss("constant").alias("baseline_log_loss"),
        )
        .withColumn("training_renewal_rate", rate)
    )
    ends = feats.groupBy("name_id", "interval_id").agg(F.max("expires_at").alias("end_time"))
    live = ends.where(F.col("end_time") > lit_ts(as_of))
    current = feats.where(F.col("last_in_interval")).join(live, ["name_id", "interval_id"])
    return predict(model, current).select("name_id", "end_time", "renewal_probability"), evaluation


def expiring_renewal_forecast(propensity: DataFrame) -> DataFrame:
    """Expected renewals of upcoming expirations per expiry month.

    Sums the predicted renewal probabilities of the live leases ending in
    each month; ``expected_renewal_rate_pct`` is that sum over the month's
    expirations.
    """
    g = propensity.groupBy(month_of("end_time").alias("expiry_month")).agg(
        F.count(F.lit(1)).cast("long").alias("expirations"),
        F.sum("renewal_probability").alias("expected_renewals"),
    )
    return g.withColumn(
        "expected_renewal_rate_pct", F.lit(100.0) * F.col("expected_renewals") / F.col("expirations")
    )
