"""Explicit schemas of the registry, price, ledger and snapshot tables.

Reading with a fixed schema keeps the jobs independent of file footers,
lets Parquet prune columns and push filters, and fails loudly when an
upstream layout changes.
"""

from __future__ import annotations

from pyspark.sql import types as T

WEI = T.DecimalType(38, 0)

_LOG_COLUMNS = [
    T.StructField("evt_tx_hash", T.BinaryType()),
    T.StructField("contract_address", T.BinaryType()),
    T.StructField("evt_tx_from", T.BinaryType()),
    T.StructField("evt_index", T.LongType()),
    T.StructField("evt_block_time", T.TimestampType()),
    T.StructField("evt_block_number", T.LongType()),
]


def _log(*extra: T.StructField) -> T.StructType:
    return T.StructType(list(_LOG_COLUMNS) + list(extra))


REGISTRAR_CONTROLLERS = T.StructType(
    [
        T.StructField("contract_address", T.BinaryType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("label_column", T.StringType()),
        T.StructField("has_premium", T.BooleanType()),
        T.StructField("deployed_at", T.TimestampType()),
        T.StructField("retired_at", T.TimestampType()),
    ]
)

REGISTERED_LEGACY = _log(
    T.StructField("name", T.StringType()),
    T.StructField("label", T.BinaryType()),
    T.StructField("owner", T.BinaryType()),
    T.StructField("cost", WEI),
    T.StructField("expires", WEI),
)

REGISTERED_V4 = _log(
    T.StructField("name", T.StringType()),
    T.StructField("label", T.BinaryType()),
    T.StructField("owner", T.BinaryType()),
    T.StructField("baseCost", WEI),
    T.StructField("premium", WEI),
    T.StructField("expires", WEI),
)

REGISTERED_V5 = _log(
    T.StructField("name", T.StringType()),
    T.StructField("labelhash", T.BinaryType()),
    T.StructField("owner", T.BinaryType()),
    T.StructField("baseCost", WEI),
    T.StructField("premium", WEI),
    T.StructField("expires", WEI),
    T.StructField("referrer", T.BinaryType()),
)

RENEWED_LEGACY = _log(
    T.StructField("name", T.StringType()),
    T.StructField("label", T.BinaryType()),
    T.StructField("cost", WEI),
    T.StructField("expires", WEI),
)

RENEWED_V5 = _log(
    T.StructField("name", T.StringType()),
    T.StructField("labelhash", T.BinaryType()),
    T.StructField("cost", WEI),
    T.StructField("expires", WEI),
    T.StructField("referrer", T.BinaryType()),
)

RENEWED_V4_CURATED = T.StructType(
    [
        T.StructField("evt_tx_hash", T.BinaryType()),
        T.StructField("evt_index", T.LongType()),
        T.StructField("evt_block_time", T.TimestampType()),
        T.StructField("evt_block_number", T.LongType()),
        T.StructField("label", T.BinaryType()),
        T.StructField("cost", WEI),
        T.StructField("expires", WEI),
    ]
)

TOKEN_PRICES = T.StructType(
    [
        T.StructField("minute", T.TimestampType()),
        T.StructField("blockchain", T.StringType()),
        T.StructField("contract_address", T.BinaryType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("decimals", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
    ]
)

LEDGER_ENTRIES = T.StructType(
    [
        T.StructField("period", T.TimestampType()),
        T.StructField("ledger", T.StringType()),
        T.StructField("account", T.IntegerType()),
        T.StructField("item", T.StringType()),
        T.StructField("token", T.StringType()),
        T.StructField("amount", T.DecimalType(28, 8)),
        T.StructField("token_amount", T.DecimalType(38, 18)),
    ]
)

EXPIRY_SNAPSHOT = T.StructType(
    [
        T.StructField("label", T.BinaryType()),
        T.StructField("name", T.StringType()),
        T.StructField("expires", T.TimestampType()),
        T.StructField("observed_at", T.TimestampType()),
    ]
)

NAME_TRANSFERS = T.StructType(
    [
        T.StructField("evt_tx_hash", T.BinaryType()),
        T.StructField("evt_index", T.LongType()),
        T.StructField("evt_block_time", T.TimestampType()),
        T.StructField("evt_block_number", T.LongType()),
        T.StructField("label", T.BinaryType()),
        T.StructField("from_owner", T.BinaryType()),
        T.StructField("to_owner", T.BinaryType()),
    ]
)

# Canonical event log produced by ``unify_events`` and the ingest job.
EVENTS = T.StructType(
    [
        T.StructField("evt_tx_hash", T.BinaryType()),
        T.StructField("evt_index", T.LongType()),
        T.StructField("name_id", T.BinaryType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("expires_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("wallet", T.BinaryType()),
        T.StructField("base_wei", WEI),
        T.StructField("premium_wei", WEI),
    ]
)

# Raw event tables by name, with their schema, the column holding the name
# hash, the event kind and the controller versions allowed in the table.
EVENT_TABLES = {
    "registered_legacy": (REGISTERED_LEGACY, "label", "register", (1, 2, 3)),
    "registered_v4": (REGISTERED_V4, "label", "register", (4,)),
    "registered_v5": (REGISTERED_V5, "labelhash", "register", (5,)),
    "renewed_legacy": (RENEWED_LEGACY, "label", "renew", (1, 2, 3, 4)),
    "renewed_v5": (RENEWED_V5, "labelhash", "renew", (5,)),
}

OTHER_TABLES = {
    "registrar_controllers": REGISTRAR_CONTROLLERS,
    "renewed_v4_curated": RENEWED_V4_CURATED,
    "token_prices": TOKEN_PRICES,
    "ledger_entries": LEDGER_ENTRIES,
    "expiry_snapshot": EXPIRY_SNAPSHOT,
    "name_transfers": NAME_TRANSFERS,
}


def schema_of(table: str) -> T.StructType:
    if table in EVENT_TABLES:
        return EVENT_TABLES[table][0]
    return OTHER_TABLES[table]
