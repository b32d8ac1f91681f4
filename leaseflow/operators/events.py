"""The canonical event log and the revenue payment rows built from it.

The registry emits registrations and renewals from five controller
versions in three registration and two renewal layouts. ``unify_events``
maps them onto one schema so that every metric reads a single log.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaseflow import config
from leaseflow.functions.columns import from_epoch, lit_ts
from leaseflow.sources.schemas import EVENT_TABLES
from leaseflow.sources.tables import RegistryTables

LOG_KEY = ["evt_tx_hash", "evt_index"]

# Order of one name's events: time, then expiry, then the log identity, so
# that ties are broken the same way on every run.
EVENT_ORDER = ["event_time", "expires_at", "evt_tx_hash", "evt_index"]

EVENT_COLUMNS = [
    "evt_tx_hash",
    "evt_index",
    "name_id",
    "event_time",
    "expires_at",
    "kind",
    "version",
    "wallet",
    "base_wei",
    "premium_wei",
]


def name_window() -> Window:
    """Window over one name's events in canonical order."""
    return Window.partitionBy("name_id").orderBy(*EVENT_ORDER)


def name_scan(df: DataFrame, specs: list[tuple[str, str, str]]) -> DataFrame:
    """Adds values along each name's events in canonical order.

    Each spec is ``(output, how, column)`` with ``how`` one of ``max_prior``
    (greatest value among the name's earlier events), ``max_upto`` and
    ``sum_upto`` (up to and including the event), ``lag`` and ``lead`` (the
    previous and next event's value). All of them share one sort.

    A name's history stays short however much data there is: each renewal adds
    whole years, so more data means more names, not longer histories.
    """
    window = name_window()
    prior = window.rowsBetween(Window.unboundedPreceding, -1)
    upto = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = {
        "max_prior": lambda column: F.max(column).over(prior),
        "max_upto": lambda column: F.max(column).over(upto),
        "sum_upto": lambda column: F.sum(column).over(upto),
        "lag": lambda column: F.lag(column).over(window),
        "lead": lambda column: F.lead(column).over(window),
    }
    return df.select("*", *[values[how](column).alias(output) for output, how, column in specs])


def align_layout(df: DataFrame, table: str) -> DataFrame:
    """Projects one raw event table onto the canonical columns.

    The controller version is attached later from ``contract_address``.
    """
    _, key_col, kind, _ = EVENT_TABLES[table]
    cols = set(df.columns)
    if "baseCost" in cols:
        base = F.col("baseCost")
        premium = F.coalesce(F.col("premium"), F.lit(0).cast("decimal(38,0)"))
    else:
        base = F.col("cost")
        premium = F.lit(0).cast("decimal(38,0)")
    if kind == config.KIND_RENEW:
        premium = F.lit(0).cast("decimal(38,0)")
    return df.select(
        "evt_tx_hash",
        "evt_index",
        "contract_address",
        F.col(key_col).alias("name_id"),
        F.col("evt_block_time").alias("event_time"),
        from_epoch("expires").alias("expires_at"),
        F.lit(kind).alias("kind"),
        F.col("evt_tx_from").alias("wallet"),
        base.cast("decimal(38,0)").alias("base_wei"),
        premium.cast("decimal(38,0)").alias("premium_wei"),
    )


def attach_version(events: DataFrame, controllers: DataFrame) -> DataFrame:
    """Adds the controller version of each log (NULL for unknown contracts).

    The controller table has one row per deployed registrar contract, a
    handful of rows whatever the data volume, so it is broadcast and the
    large side is never shuffled for this join.
    """
    versions = controllers.select("contract_address", "version").dropDuplicates(
        ["contract_address"]
    )
    return events.join(F.broadcast(versions), "contract_address", "left")


def union_layouts(tables: RegistryTables) -> DataFrame:
    """All raw logs of the five tables in the canonical layout, repeats kept."""
    parts = [align_layout(df, name) for name, df in tables.event_tables().items()]
    raw = reduce(DataFrame.unionByName, parts)
    return attach_version(raw, tables.controllers).select(*EVENT_COLUMNS)


def dedupe_logs(events: DataFrame) -> DataFrame:
    """Keeps one row per log (evt_tx_hash, evt_index).

    Rows sharing a log key are exact copies, so a distinct over the whole
    row keeps one of each. Grouping on every column lets Spark use a hash
    aggregate (binary values cannot sit in a hash aggregation buffer, so a
    key-only dedupe would fall back to sorting the whole log), and its
    partial pass before the shuffle means even a log repeated millions of
    times sends one copy per input partition.
    """
    return events.distinct()


def unify_events(tables: RegistryTables, columns: list[str] | None = None, by_name: bool = False) -> DataFrame:
    """The canonical event log: one row per distinct log of the five tables.

    Columns: evt_tx_hash, evt_index, name_id, event_time, expires_at, kind
    ('register' or 'renew'), version (of the emitting controller), wallet
    (the transaction sender), base_wei and premium_wei (raw costs).

    ``columns`` narrows the log to the log key plus the columns a query
    reads. The projection happens before the deduplicating shuffle, which
    cannot be pruned afterwards, so a query moves only what it uses.

    With ``by_name`` the log is hashed on ``name_id`` before copies are
    removed, so that this one shuffle also serves the windows per name.
    """
    wanted = EVENT_COLUMNS if columns is None else columns
    keep = LOG_KEY + [c for c in EVENT_COLUMNS if c in wanted and c not in LOG_KEY]
    raw = union_layouts(tables).select(*keep)
    return dedupe_logs(raw.repartition("name_id") if by_name else raw)


def in_window(col, start: _dt.datetime, end: _dt.datetime):
    """Half-open time range test ``start <= t < end``."""
    return (F.col(col) >= lit_ts(start)) & (F.col(col) < lit_ts(end))


def splice_corrections(
    events: DataFrame,
    curated: DataFrame,
    start: _dt.datetime = config.CORRECTION_START,
    end: _dt.datetime = config.CORRECTION_END,
    version: int = config.CORRECTION_VERSION,
    lease: bool = False,
) -> DataFrame:
    """Payment rows with one version's renewals replaced inside a time window.

    Every log of ``events`` is kept except the renewals of ``version`` whose
    event time is in ``[start, end)``; those are replaced by the distinct
    curated rows inside the same window. The swap goes by time alone, so a
    curated row needs no matching raw log and vice versa. With ``lease`` each
    payment also carries its ``name_id`` and ``expires_at``.
    """
    bad = (
        (F.col("kind") == config.KIND_RENEW)
        & (F.col("version") == version)
        & in_window("event_time", start, end)
    )
    kept = events.where(~F.coalesce(bad, F.lit(False))).select(
        "evt_tx_hash",
        "evt_index",
        "event_time",
        "kind",
        "version",
        "base_wei",
        "premium_wei",
        F.lit(False).alias("corrected"),
        *(["name_id", "expires_at"] if lease else []),
    )
    fixed = (
        curated.where(in_window("evt_block_time", start, end))
        .dropDuplicates()
        .select(
            "evt_tx_hash",
            "evt_index",
            F.col("evt_block_time").alias("event_time"),
            F.lit(config.KIND_RENEW).alias("kind"),
            F.lit(version).cast("int").alias("version"),
            F.col("cost").cast("decimal(38,0)").alias("base_wei"),
            F.lit(0).cast("decimal(38,0)").alias("premium_wei"),
            F.lit(True).alias("corrected"),
            *([F.col("label").alias("name_id"), from_epoch("expires").alias("expires_at")] if lease else []),
        )
    )
    return kept.unionByName(fixed)


def with_curated_costs(
    events: DataFrame,
    curated: DataFrame,
    start: _dt.datetime = config.CORRECTION_START,
    end: _dt.datetime = config.CORRECTION_END,
    version: int = config.CORRECTION_VERSION,
) -> DataFrame:
    """The event log with ``corrected`` and ``curated_cost``.

    Renewals of ``version`` inside ``[start, end)`` are ``corrected``: they carry
    the cost of the curated row with the same log key, NULL without one. The
    join is an equi-join on the log key, restricted to the window on both sides.
    """
    bad = (
        (F.col("kind") == config.KIND_RENEW)
        & (F.col("version") == version)
        & in_window("event_time", start, end)
    )
    flagged = events.withColumn("corrected", F.coalesce(bad, F.lit(False)))
    fixes = (
        curated.where(in_window("evt_block_time", start, end))
        .select(*LOG_KEY, F.col("cost").alias("curated_cost"))
        .dropDuplicates(LOG_KEY)
    )
    swapped = flagged.where("corrected").join(fixes, LOG_KEY, "left")
    return flagged.where(~F.col("corrected")).unionByName(swapped, allowMissingColumns=True)


def corrected_costs(events: DataFrame, curated: DataFrame) -> DataFrame:
    """The event log with a ``spent_wei`` column that uses curated costs.

    A corrected renewal spends its curated cost (0 when that row is missing or
    its cost is NULL); every other event spends ``base_wei + premium_wei``.
    """
    zero = F.lit(0).cast("decimal(38,0)")
    spent = F.when(F.col("corrected"), F.coalesce("curated_cost", zero)).otherwise(
        F.col("base_wei") + F.coalesce("premium_wei", zero)
    )
    costs = with_curated_costs(events, curated).withColumn("spent_wei", spent.cast("decimal(38,0)"))
    return costs.drop("corrected", "curated_cost")


# DuckDB SQL used by the tests to check these operators on the same tables.
# Timestamps are normalised to naive UTC with make_timestamp(epoch_us(...)).

EVENT_LOG_CTE = """
raw_logs AS (
    SELECT evt_tx_hash, evt_index, contract_address, label AS name_id,
           make_timestamp(epoch_us(evt_block_time)) AS event_time,
           make_timestamp(CAST(expires AS BIGINT) * 1000000) AS expires_at,
           'register' AS kind, evt_tx_from AS wallet,
           CAST(cost AS DECIMAL(38,0)) AS base_wei, CAST(0 AS DECIMAL(38,0)) AS premium_wei
    FROM registered_legacy
    UNION ALL
    SELECT evt_tx_hash, evt_index, contract_address, label,
           make_timestamp(epoch_us(evt_block_time)),
           make_timestamp(CAST(expires AS BIGINT) * 1000000),
           'register', evt_tx_from,
           CAST(baseCost AS DECIMAL(38,0)), CAST(COALESCE(premium, 0) AS DECIMAL(38,0))
    FROM registered_v4
    UNION ALL
    SELECT evt_tx_hash, evt_index, contract_address, labelhash,
           make_timestamp(epoch_us(evt_block_time)),
           make_timestamp(CAST(expires AS BIGINT) * 1000000),
           'register', evt_tx_from,
           CAST(baseCost AS DECIMAL(38,0)), CAST(COALESCE(premium, 0) AS DECIMAL(38,0))
    FROM registered_v5
    UNION ALL
    SELECT evt_tx_hash, evt_index, contract_address, label,
           make_timestamp(epoch_us(evt_block_time)),
           make_timestamp(CAST(expires AS BIGINT) * 1000000),
           'renew', evt_tx_from,
           CAST(cost AS DECIMAL(38,0)), CAST(0 AS DECIMAL(38,0))
    FROM renewed_legacy
    UNION ALL
    SELECT evt_tx_hash, evt_index, contract_address, labelhash,
           make_timestamp(epoch_us(evt_block_time)),
           make_timestamp(CAST(expires AS BIGINT) * 1000000),
           'renew', evt_tx_from,
           CAST(cost AS DECIMAL(38,0)), CAST(0 AS DECIMAL(38,0))
    FROM renewed_v5
),
events AS (
    SELECT DISTINCT ON (r.evt_tx_hash, r.evt_index)
           r.evt_tx_hash, r.evt_index, r.name_id, r.event_time, r.expires_at, r.kind,
           c.version, r.wallet, r.base_wei, r.premium_wei
    FROM raw_logs r
    LEFT JOIN registrar_controllers c ON r.contract_address = c.contract_address
)
"""

UNIFY_EVENTS_SQL = "WITH " + EVENT_LOG_CTE + " SELECT * FROM events"

# Payment rows: raw logs outside the faulty version-4 renewal window plus the
# curated rows inside it.
PAYMENTS_PART = """
payments AS (
    SELECT evt_tx_hash, evt_index, event_time, kind, version, base_wei, premium_wei,
           false AS corrected
    FROM events
    WHERE NOT (kind = 'renew' AND version IS NOT DISTINCT FROM 4
               AND event_time >= TIMESTAMP '2024-12-01' AND event_time < TIMESTAMP '2025-10-01')
    UNION ALL
    SELECT DISTINCT evt_tx_hash, evt_index, make_timestamp(epoch_us(evt_block_time)),
           'renew', 4, CAST(cost AS DECIMAL(38,0)), CAST(0 AS DECIMAL(38,0)), true
    FROM renewed_v4_curated
    WHERE make_timestamp(epoch_us(evt_block_time)) >= TIMESTAMP '2024-12-01'
      AND make_timestamp(epoch_us(evt_block_time)) < TIMESTAMP '2025-10-01'
)
"""

PAYMENTS_CTE = EVENT_LOG_CTE + "," + PAYMENTS_PART

# The same payments with the name and expiry of the row each came from.
LEASE_PAYMENTS_CTE = PAYMENTS_CTE + """,
lease_payments AS (
    SELECT p.*, COALESCE(e.name_id, c.label) AS name_id, COALESCE(e.expires_at, c.expires_at) AS expires_at
    FROM payments p
    LEFT JOIN events e ON NOT p.corrected AND e.evt_tx_hash = p.evt_tx_hash AND e.evt_index = p.evt_index
    LEFT JOIN (SELECT DISTINCT evt_tx_hash, evt_index, label,
                      make_timestamp(CAST(expires AS BIGINT) * 1000000) AS expires_at FROM renewed_v4_curated) c
      ON p.corrected AND c.evt_tx_hash = p.evt_tx_hash AND c.evt_index = p.evt_index
)
"""

SPLICE_CORRECTIONS_SQL = "WITH " + PAYMENTS_CTE + " SELECT * FROM payments"
