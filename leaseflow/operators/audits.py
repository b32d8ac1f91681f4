"""Checks on what the metrics rest on: which controller carries the traffic,
whether the replaced renewal costs are the faulty ones, and how far transaction
senders stand for name owners."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaseflow import config
from leaseflow.functions.columns import month_of
from leaseflow.operators.events import EVENT_LOG_CTE as _EVENT_LOG_CTE
from leaseflow.operators.events import LOG_KEY, in_window


def controller_migration_lag(events: DataFrame, controllers: DataFrame) -> DataFrame:
    """Calendar months from a version's deployment until it carries most events.

    A version leads a month with more than half of all its events, those of
    unknown versions included. One row per deployed version; one that never led
    since its deployment has nulls.
    """
    per_month = events.groupBy(month_of("event_time").alias("month"), "version").agg(F.count("*").alias("events"))
    total = F.sum("events").over(Window.partitionBy("month"))  # one row per version
    shares = per_month.withColumn("share", F.lit(100.0) * F.col("events") / total).where(F.col("share") > 50)
    deployed = controllers.groupBy("version").agg(F.min("deployed_at").alias("deployed_at"))
    since = month_of("deployed_at")
    leads = deployed.join(shares, "version", "left").withColumn(
        "lead", F.when(F.col("month") >= since, F.struct("month", "share"))
    )
    first = leads.groupBy("version", "deployed_at").agg(F.min("lead").alias("lead"))
    return first.select(
        "version",
        "deployed_at",
        F.col("lead.month").alias("lead_month"),
        F.months_between("lead.month", since).cast("int").alias("lag_months"),
        F.col("lead.share").alias("lead_share_pct"),
    )


def renewal_correction_audit(events: DataFrame, curated: DataFrame) -> DataFrame:
    """Raw renewal costs of the corrected version against the curated copy, by month.

    Logs match on the log key. Costs are summed over logs that have one on both
    sides; ``replaced`` marks the months whose costs the revenue metrics replace.
    """
    faulty = (F.col("kind") == config.KIND_RENEW) & (F.col("version") == config.CORRECTION_VERSION)
    raw = events.where(faulty).select(*LOG_KEY, "event_time", F.col("base_wei").alias("raw_cost"))
    fixed = curated.distinct().select(*LOG_KEY, "evt_block_time", F.col("cost").alias("curated_cost"))
    logs = raw.join(fixed, LOG_KEY, "full").withColumn("at", F.coalesce("event_time", "evt_block_time"))
    in_raw, in_curated = F.col("event_time").isNotNull(), F.col("evt_block_time").isNotNull()
    both = in_raw & in_curated
    known = both & F.col("raw_cost").isNotNull() & F.col("curated_cost").isNotNull()

    def wei(column: str) -> F.Column:
        return F.coalesce(F.sum(F.when(known, F.col(column))), F.lit(0)).cast("decimal(38,0)")

    return (
        logs.groupBy(month_of("at").alias("month"))
        .agg(
            F.count_if(both).alias("matched"),
            F.count_if(known & (F.col("raw_cost") != F.col("curated_cost"))).alias("differing"),
            F.count_if(both & F.col("curated_cost").isNull()).alias("unknown_cost"),
            F.count_if(in_raw & ~in_curated).alias("raw_only"),
            F.count_if(in_curated & ~in_raw).alias("curated_only"),
            wei("raw_cost").alias("raw_wei"),
            wei("curated_cost").alias("curated_wei"),
        )
        .withColumn("replaced", in_window("month", config.CORRECTION_START, config.CORRECTION_END))
    )


def relayed_registrations_audit(registrations: list[DataFrame]) -> DataFrame:
    """How many registrations a month were sent by someone else than the owner.

    Takes the raw registration tables. ``new_senders`` and ``new_owners`` count
    wallets whose first registration in that role falls in the month.
    """
    columns = [*LOG_KEY, "owner", F.col("evt_tx_from").alias("wallet"), month_of("evt_block_time").alias("month")]
    logs = reduce(DataFrame.unionByName, [table.select(*columns) for table in registrations]).distinct()
    counts = logs.groupBy("month").agg(
        F.count("*").alias("registrations"),
        F.count_if(F.col("wallet") != F.col("owner")).alias("relayed"),
        F.count_if(F.col("wallet").isNull()).alias("unknown_sender"),
    )
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("who")) for role in ("wallet", "owner")])
    firsts = logs.select("month", F.inline(roles)).where("who IS NOT NULL").groupBy("role", "who").agg(F.min("month").alias("month"))
    new = firsts.groupBy("month").agg(
        F.count_if(F.col("role") == "wallet").alias("new_senders"), F.count_if(F.col("role") == "owner").alias("new_owners")
    )
    return counts.join(new, "month", "left").select(
        "month",
        "registrations",
        "relayed",
        "unknown_sender",
        (F.lit(100.0) * F.col("relayed") / F.col("registrations")).alias("relayed_pct"),
        F.coalesce("new_senders", F.lit(0)).cast("long").alias("new_senders"),
        F.coalesce("new_owners", F.lit(0)).cast("long").alias("new_owners"),
    )


CONTROLLER_MIGRATION_LAG_SQL = "WITH " + _EVENT_LOG_CTE + """
, months AS (SELECT date_trunc('month', event_time) AS month, COUNT(*) AS n FROM events GROUP BY 1),
deployed AS (SELECT version, MIN(make_timestamp(epoch_us(deployed_at))) AS deployed_at FROM registrar_controllers GROUP BY 1),
leads AS (
    SELECT d.version, m.month, 100.0::DOUBLE * COUNT(*) / ANY_VALUE(m.n) AS pct
    FROM deployed d JOIN events e ON e.version = d.version JOIN months m ON m.month = date_trunc('month', e.event_time)
    WHERE m.month >= date_trunc('month', d.deployed_at)
    GROUP BY 1, 2 HAVING 2 * COUNT(*) > ANY_VALUE(m.n)
)
SELECT d.version, d.deployed_at, MIN(l.month) AS lead_month,
       CAST(date_diff('month', d.deployed_at, MIN(l.month)) AS INT) AS lag_months, ARG_MIN(l.pct, l.month) AS lead_share_pct
FROM deployed d LEFT JOIN leads l ON l.version = d.version GROUP BY 1, 2
"""

RENEWAL_CORRECTION_AUDIT_SQL = "WITH " + _EVENT_LOG_CTE + """
, logs AS (
    SELECT date_trunc('month', COALESCE(r.event_time, make_timestamp(epoch_us(c.evt_block_time)))) AS month,
           r.event_time IS NOT NULL AS raw, c.evt_block_time IS NOT NULL AS fixed, r.base_wei AS a, c.cost AS b
    FROM (SELECT * FROM events WHERE kind = 'renew' AND version = 4) r
    FULL JOIN (SELECT DISTINCT * FROM renewed_v4_curated) c USING (evt_tx_hash, evt_index)
)
SELECT month, COUNT(*) FILTER (WHERE raw AND fixed) AS matched, COUNT(*) FILTER (WHERE raw AND fixed AND a <> b) AS differing,
       COUNT(*) FILTER (WHERE raw AND fixed AND b IS NULL) AS unknown_cost, COUNT(*) FILTER (WHERE NOT fixed) AS raw_only,
       COUNT(*) FILTER (WHERE NOT raw) AS curated_only,
       CAST(COALESCE(SUM(a) FILTER (WHERE fixed AND b IS NOT NULL), 0) AS DECIMAL(38,0)) AS raw_wei,
       CAST(COALESCE(SUM(b) FILTER (WHERE raw AND a IS NOT NULL), 0) AS DECIMAL(38,0)) AS curated_wei,
       month >= TIMESTAMP '2024-12-01' AND month < TIMESTAMP '2025-10-01' AS replaced
FROM logs GROUP BY month
"""

RELAYED_REGISTRATIONS_AUDIT_SQL = """
WITH logs AS (
    SELECT DISTINCT evt_tx_hash, evt_index, owner, evt_tx_from AS wallet,
           date_trunc('month', make_timestamp(epoch_us(evt_block_time))) AS month
    FROM (SELECT evt_tx_hash, evt_index, owner, evt_tx_from, evt_block_time FROM registered_legacy
          UNION ALL SELECT evt_tx_hash, evt_index, owner, evt_tx_from, evt_block_time FROM registered_v4
          UNION ALL SELECT evt_tx_hash, evt_index, owner, evt_tx_from, evt_block_time FROM registered_v5)
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY wallet ORDER BY month) AS sent, ROW_NUMBER() OVER (PARTITION BY owner ORDER BY month) AS owned
    FROM logs
)
SELECT month, COUNT(*) AS registrations, COUNT(*) FILTER (WHERE wallet <> owner) AS relayed,
       COUNT(*) FILTER (WHERE wallet IS NULL) AS unknown_sender,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE wallet <> owner) / COUNT(*) AS relayed_pct,
       COUNT(*) FILTER (WHERE sent = 1 AND wallet IS NOT NULL) AS new_senders, COUNT(*) FILTER (WHERE owned = 1) AS new_owners
FROM ranked GROUP BY month
"""
