"""Named queries over one data set folder.

Each function takes a Spark session and the folder holding the input tables
(``<data_dir>/<table>.parquet``) and returns a lazy DataFrame. Nothing is
collected; the caller decides whether to show, write or count the result.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from leaseflow import config
from leaseflow.operators import activity, audits, events as ev, holders, ledger, lifecycle, lookalikes, quality, reconcile
from leaseflow.operators import relayers, reports, revenue, sketches
from leaseflow.operators import payments as pay
from leaseflow.session import write_scratch
from leaseflow.sources.tables import RegistryTables


def _tables(spark: SparkSession, data_dir: str) -> RegistryTables:
    return RegistryTables.load(spark, data_dir)


# Columns of the event log each family of queries reads; the log is narrowed
# to them before its deduplicating shuffle.
LIFECYCLE = ["name_id", "event_time", "expires_at", "kind"]
WALLET_TIME = ["wallet", "event_time"]
PAYMENT = ["event_time", "kind", "version", "base_wei", "premium_wei"]


def _events(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return ev.unify_events(_tables(spark, data_dir), columns)


def _logs_with_copies(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The raw logs narrowed to ``columns``, copies of a log kept.

    Only for queries whose answer is the same when a log is stored twice
    (earliest times, distinct wallet-months, distinct-count sketches): they
    skip the deduplicating shuffle and go straight to their own grouping,
    whose partial aggregation absorbs the copies before any shuffle.
    """
    return ev.union_layouts(_tables(spark, data_dir)).select(*columns)


def in_order(metric: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Returns a monthly metric by month, then by its next column."""

    @wraps(metric)
    def ordered(*args, **options) -> DataFrame:
        rows = metric(*args, **options)
        return rows.orderBy(*rows.columns[:2])

    return ordered


def _lifecycle_events(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    """The event log for windows per name."""
    return ev.unify_events(_tables(spark, data_dir), LIFECYCLE + (extra or []), by_name=True)


def _payments(t: RegistryTables) -> DataFrame:
    return ev.splice_corrections(ev.unify_events(t, PAYMENT), t.curated)


# Building blocks ----------------------------------------------------------


def unify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical row per distinct registration or renewal log."""
    return _events(spark, data_dir)


def splice_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue payment rows with the faulty version-4 renewal window replaced."""
    return _payments(_tables(spark, data_dir))


def monthly_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean USD price of the settlement token."""
    return revenue.monthly_avg_price(_tables(spark, data_dir).prices)


def active_intervals(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Lease intervals of every name up to ``as_of``."""
    return lifecycle.active_intervals(_lifecycle_events(spark, data_dir), as_of)


def score_terms(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Every term whose grace has closed, marked renewed or churned."""
    return lifecycle.score_terms(_lifecycle_events(spark, data_dir), as_of)


def first_seen_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sending wallet's first action."""
    return activity.first_seen_wallets(_events(spark, data_dir, WALLET_TIME))


def monthly_token_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact monthly registration, premium and renewal wei."""
    return revenue.monthly_token_revenue(_payments(_tables(spark, data_dir)))


def name_status_as_of(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Each name's lease status at ``as_of``."""
    return lifecycle.name_status_as_of(active_intervals(spark, data_dir, as_of), as_of)


# The nine monthly metrics -------------------------------------------------


@in_order
def actions_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations, premium registrations and renewals per month."""
    return activity.actions_per_month(_events(spark, data_dir, ["event_time", "kind", "premium_wei"]))


@in_order
def revenue_usd_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash-basis monthly revenue in tokens and USD by category."""
    t = _tables(spark, data_dir)
    return revenue.revenue_usd_by_category(
        revenue.monthly_token_revenue(_payments(t)), revenue.monthly_avg_price(t.prices)
    )


@in_order
def active_names_per_month(
    spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Monthly net change and running total of names with a live lease."""
    return lifecycle.active_names_per_month(active_intervals(spark, data_dir, as_of), as_of)


@in_order
def new_wallets_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-time wallets per month and the running distinct count."""
    # Only each wallet's earliest time is used, which copies don't change.
    return activity.new_wallets_per_month(activity.first_seen_wallets(_logs_with_copies(spark, data_dir, WALLET_TIME)))


@in_order
def renewal_rate_per_month(
    spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Renewal rate by expiry cohort for cohorts whose grace has closed."""
    return lifecycle.renewal_rate_per_month(score_terms(spark, data_dir, as_of))


@in_order
def upcoming_expirations(
    spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Future expirations of live leases by month and tenure bucket."""
    return lifecycle.upcoming_expirations(active_intervals(spark, data_dir, as_of), as_of)


@in_order
def ledger_revenue_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly registration and renewal revenue from the accrual ledger."""
    return ledger.ledger_revenue_per_month(_tables(spark, data_dir).ledger)


@in_order
def ledger_revenue_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly accrual-ledger revenue per account code."""
    return ledger.ledger_revenue_by_account(_tables(spark, data_dir).ledger)


@in_order
def premium_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly base and premium amounts of version 4-5 registrations."""
    return revenue.premium_proportion(_events(spark, data_dir, PAYMENT))


def referrer_revenue_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version-5 revenue per referrer and month, exact in wei."""
    t = _tables(spark, data_dir)
    return revenue.referrer_revenue_per_month(t.registered_v5, t.renewed_v5)


# Reports ------------------------------------------------------------------


def actions_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.actions_pivot(actions_per_month(spark, data_dir))


def action_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.action_totals(actions_per_month(spark, data_dir))


def revenue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_mix(revenue_usd_by_category(spark, data_dir))


def revenue_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_run_rate(revenue_usd_by_category(spark, data_dir))


def net_change_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.net_change_direction(active_names_per_month(spark, data_dir))


def renewal_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.renewal_rate_series(renewal_rate_per_month(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_snapshot(
        active_names_per_month(spark, data_dir), new_wallets_per_month(spark, data_dir)
    )


def recent_renewal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_renewal_rate(renewal_rate_per_month(spark, data_dir))


def expirations_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.expirations_pivot(upcoming_expirations(spark, data_dir))


def expiration_horizon_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.expiration_horizon_split(upcoming_expirations(spark, data_dir))


def one_shot_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.one_shot_exposure(upcoming_expirations(spark, data_dir))


# Reconciliation and audits ------------------------------------------------


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event revenue against the accrual ledger's revenue."""
    t = _tables(spark, data_dir)
    return reconcile.reconcile_revenue(
        revenue_usd_by_category(spark, data_dir),
        ledger.ledger_usd_per_month(t.ledger, config.LEDGER_REVENUE_BOOK),
    )


def reconcile_revenue_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event revenue against the ledger's cash book."""
    t = _tables(spark, data_dir)
    return reconcile.reconcile_revenue(
        revenue_usd_by_category(spark, data_dir),
        ledger.ledger_usd_per_month(t.ledger, config.LEDGER_CASH_BOOK),
    )


def reconcile_expirations(
    spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.SNAPSHOT_AS_OF
) -> DataFrame:
    """Upcoming expirations against the independent expiry snapshot."""
    t = _tables(spark, data_dir)
    return reconcile.reconcile_expirations(upcoming_expirations(spark, data_dir, as_of), t.snapshot, as_of)


def orphan_audit(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Live intervals without a registration, by tenure bucket."""
    return lifecycle.orphan_audit(active_intervals(spark, data_dir, as_of), as_of)


def ledger_dropped_entries_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.ledger_dropped_entries_audit(_tables(spark, data_dir).ledger)


def price_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return revenue.price_coverage_audit(_payments(t), revenue.monthly_avg_price(t.prices))


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.event_quality_report(t.event_tables(), t.controllers)


def duplicate_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_log_audit(_tables(spark, data_dir).event_tables())


# Further metrics ----------------------------------------------------------


def revenue_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_version(_payments(_tables(spark, data_dir)))


def actions_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.actions_by_version(_events(spark, data_dir, ["event_time", "kind", "version", "premium_wei"]))


def _spent(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return ev.corrected_costs(ev.unify_events(t), t.curated)


def wallet_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.wallet_activity_summary(_spent(spark, data_dir))


def top_wallets_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_wallets_by_spend(_spent(spark, data_dir))


@in_order
def wallet_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """What wallets have brought in by the month of their first activity."""
    return activity.wallet_cohort_revenue(_spent(spark, data_dir))


def name_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.name_history_summary(_lifecycle_events(spark, data_dir, ["wallet"]))


def renewal_rate_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.renewal_rate_by_tenure(_lifecycle_events(spark, data_dir))


def premium_decay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium paid against whole days since the name's release."""
    return lifecycle.premium_decay_curve(_lifecycle_events(spark, data_dir, ["premium_wei"]))


def renewal_rate_by_term_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.renewal_rate_by_term_length(_lifecycle_events(spark, data_dir))


def monthly_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_active_wallets(_logs_with_copies(spark, data_dir, WALLET_TIME))


def wallet_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.wallet_retention_cohorts(_logs_with_copies(spark, data_dir, WALLET_TIME))


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    tokens = revenue.monthly_token_revenue(_payments(t))
    return revenue.cumulative_revenue(tokens, revenue.monthly_avg_price(t.prices))


def revenue_growth_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    tokens = revenue.monthly_token_revenue(_payments(t))
    return revenue.revenue_growth_yoy(tokens, revenue.monthly_avg_price(t.prices))


def term_length_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.term_length_mix(_events(spark, data_dir, ["event_time", "expires_at", "kind"]))


def grace_period_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.grace_period_renewals(_lifecycle_events(spark, data_dir))


def expiring_names_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.expiring_names_list(_lifecycle_events(spark, data_dir, ["wallet"]))


def names_in_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.names_in_grace(active_intervals(spark, data_dir))


def revenue_per_active_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_per_active_name(
        revenue_usd_by_category(spark, data_dir), active_names_per_month(spark, data_dir)
    )


def name_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.name_survival_curve(active_intervals(spark, data_dir))


def reregistration_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.reregistration_gaps(_lifecycle_events(spark, data_dir, ["premium_wei"]))


def premium_auction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.premium_auction_summary(_events(spark, data_dir, ["event_time", "kind", "premium_wei"]))


def approx_monthly_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_monthly_active_wallets(_logs_with_copies(spark, data_dir, WALLET_TIME))


def approx_distinct_names_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_distinct_names_per_month(_logs_with_copies(spark, data_dir, ["name_id", "event_time"]))


def approx_renewal_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.approx_renewal_cost_quantiles(_payments(_tables(spark, data_dir)))


def _lease_payments(t: RegistryTables) -> DataFrame:
    log = ev.unify_events(t, [*PAYMENT, "name_id", "expires_at"])
    return ev.splice_corrections(log, t.curated, lease=True)


def revenue_by_name_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names, payments and exact revenue per length of the name."""
    t = _tables(spark, data_dir)
    return pay.revenue_by_name_length(_lease_payments(t), pay.name_lengths(t.event_tables()))


@in_order
def spot_price_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly USD revenue at spot prices, next to that at monthly mean prices."""
    t = _tables(spark, data_dir)
    quotes = revenue.settlement_prices(t.prices, since=None)
    return pay.spot_price_revenue(_payments(t), quotes, revenue.monthly_avg_price(t.prices))


@in_order
def accrual_revenue_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly earned revenue and deferred balance of all payments."""
    return pay.accrual_revenue_schedule(_lease_payments(_tables(spark, data_dir)))


# Graph and model ----------------------------------------------------------


def wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of wallets that acted on the same names (bulk senders left out)."""
    from leaseflow.operators import network

    return network.wallet_clusters(_events(spark, data_dir, ["wallet", "name_id"]))


def renewal_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Renewal probabilities of the live leases, and the model's evaluation."""
    from leaseflow.operators import propensity

    return propensity.renewal_scores(_lifecycle_events(spark, data_dir, PAYMENT))


def renewal_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out log loss of the renewal model against the constant rate."""
    return renewal_scores(spark, data_dir)[1]


@in_order
def expiring_renewal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected renewals of upcoming expirations by expiry month."""
    from leaseflow.operators import propensity

    return propensity.expiring_renewal_forecast(renewal_scores(spark, data_dir)[0])


def lease_yearly_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each live lease last cost per year."""
    t = _tables(spark, data_dir)
    log = ev.unify_events(t, [*LIFECYCLE, "version", "base_wei"])
    return pay.lease_yearly_costs(ev.with_curated_costs(log, t.curated))


@in_order
def renewal_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token revenue to expect from upcoming expirations by expiry month."""
    return pay.renewal_revenue_forecast(lease_yearly_costs(spark, data_dir), renewal_scores(spark, data_dir)[0])


def controller_migration_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months from each controller version's deployment until it led."""
    tables = _tables(spark, data_dir)
    return audits.controller_migration_lag(ev.unify_events(tables, ["event_time", "version"]), tables.controllers)


def renewal_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw version-4 renewal costs against the curated copy."""
    tables = _tables(spark, data_dir)
    return audits.renewal_correction_audit(ev.unify_events(tables, PAYMENT), tables.curated)


def relayed_registrations_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations sent by others than the owner, by month."""
    tables = _tables(spark, data_dir)
    return audits.relayed_registrations_audit([tables.registered_legacy, tables.registered_v4, tables.registered_v5])


# Holders ------------------------------------------------------------------


def _holder_chain(spark: SparkSession, data_dir: str, as_of: _dt.datetime) -> DataFrame:
    given = holders.hand_overs(_tables(spark, data_dir))
    return holders.holder_chain(given, active_intervals(spark, data_dir, as_of), as_of)


def holding_periods(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Each name's chain of holders, with the time each wallet held it."""
    return holders.holding_periods(_holder_chain(spark, data_dir, as_of)).drop("end_time")


def unexplained_transfers(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Transfers by wallets that aren't known to have held the name."""
    return holders.unexplained_transfers(_holder_chain(spark, data_dir, as_of))


def holders_per_month(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Names held at each month's end, their holders and the largest of them."""
    return holders.holders_per_month(holders.holding_periods(_holder_chain(spark, data_dir, as_of)), as_of)


@in_order
def released_name_outcomes(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Whether released names went back to their holder, to others or to nobody."""
    intervals = write_scratch(active_intervals(spark, data_dir, as_of), "lease-intervals")
    chain = holders.holder_chain(holders.hand_overs(_tables(spark, data_dir)), intervals, as_of)
    return holders.released_name_outcomes(chain, intervals, as_of)


def renewal_rate_by_portfolio_size(
    spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Renewal rate by how many names the holder had when the term ended."""
    periods = write_scratch(holders.holding_periods(_holder_chain(spark, data_dir, as_of)), "holding-periods")
    return holders.renewal_rate_by_portfolio_size(score_terms(spark, data_dir, as_of), periods)


def lookalike_names(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Live names that look like a name another holder has held for longer."""
    held = lookalikes.live_holdings(holders.holding_periods(_holder_chain(spark, data_dir, as_of)), as_of)
    return lookalikes.lookalike_names(held.join(lookalikes.name_texts(_tables(spark, data_dir)), "name_id"))


# Wallets ------------------------------------------------------------------


def wallets_in_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct wallets for every range of months, from stored summaries."""
    logs = _logs_with_copies(spark, data_dir, WALLET_TIME)
    return sketches.wallets_in_any_period(write_scratch(sketches.monthly_wallet_sketches(logs), "monthly-wallets"))


def wallets_kept_between_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated wallets of each year that are active in a later one, from stored summaries."""
    logs = _logs_with_copies(spark, data_dir, WALLET_TIME)
    return sketches.wallets_kept_between_periods(write_scratch(sketches.yearly_wallet_sketches(logs), "yearly-wallets"))


def relayer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders that register names for others, ranked in the sender-to-owner graph."""
    log = _events(spark, data_dir, ["wallet", "kind"])
    return relayers.relayer_rank(relayers.relayed_registrations(log, holders.hand_overs(_tables(spark, data_dir))))


def registration_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk registration campaigns of each wallet."""
    return activity.registration_bursts(_events(spark, data_dir, ["wallet", *PAYMENT]))


# More revenue -------------------------------------------------------------


@in_order
def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly change of USD revenue by payments, their size and the token price."""
    t = _tables(spark, data_dir)
    return revenue.revenue_change_drivers(_payments(t), revenue.monthly_avg_price(t.prices))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact revenue by year, version and kind, with all subtotals."""
    return revenue.revenue_cube(_payments(_tables(spark, data_dir)))


def gap_filled_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly USD revenue, also for months without a price of their own."""
    return revenue.gap_filled_revenue(monthly_token_revenue(spark, data_dir), monthly_avg_price(spark, data_dir))


def premium_half_life(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """How many days it takes for the premium of a released name to halve."""
    log = write_scratch(_lifecycle_events(spark, data_dir, ["version", "premium_wei"]), "event-log")
    return pay.premium_half_life(log, lifecycle.active_intervals(log, as_of), monthly_avg_price(spark, data_dir))


def metric_restatements(
    spark: SparkSession,
    data_dir: str,
    earlier_as_of: _dt.datetime = config.RESTATED_AS_OF,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Months of the active names and renewal rates reported earlier that have changed since."""
    log = write_scratch(_lifecycle_events(spark, data_dir), "event-log")

    def report(at: _dt.datetime) -> dict[str, DataFrame]:
        active = lifecycle.active_names_per_month(lifecycle.active_intervals(log, at), at)
        rates = lifecycle.renewal_rate_per_month(lifecycle.score_terms(log, at))
        return {
            "active_names": active.selectExpr("month", "cumulative_active AS value"),
            "renewal_rate": rates.selectExpr("expiry_month AS month", "renewal_rate_pct AS value"),
        }

    return reconcile.metric_restatements(report(earlier_as_of), report(as_of))
