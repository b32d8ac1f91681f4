"""Small hand-built cases at the edges of the lease and revenue rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from leaseflow.operators import activity, events, ledger, reports, revenue
from leaseflow.sources import schemas
from leaseflow.sources.tables import RegistryTables

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 6, 15, tzinfo=UTC)


def ts(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


def month(y, m):
    return dt.datetime(y, m, 1)


# Names, kinds, times, expiries and senders invented for the test.
LIFECYCLE_ROWS = [
    ("a", "register", ts(2022, 1, 10), ts(2023, 1, 10), "w1"),
    ("b", "register", ts(2022, 1, 10), ts(2023, 1, 10), "w2"),
    ("b", "renew", ts(2023, 4, 10), ts(2025, 1, 10), "w2"),
    ("c", "register", ts(2022, 1, 10), ts(2023, 1, 10), "w1"),
    ("c", "register", ts(2023, 4, 10, 0, 0, 1), ts(2025, 4, 10), "w3"),
    ("d", "renew", ts(2022, 3, 5), ts(2027, 3, 5), None),
    ("e", "register", ts(2022, 5, 1), ts(2023, 5, 1), "w4"),
    ("e", "renew", ts(2022, 5, 1), ts(2024, 2, 1), "w4"),
    ("f", "register", ts(2023, 6, 15), ts(2024, 6, 15), "w1"),
    ("g", "register", ts(2023, 3, 17), ts(2024, 3, 17), "w2"),
    ("h", "register", ts(2022, 1, 1), ts(2026, 1, 1), "w1"),
    ("h", "renew", ts(2022, 1, 2), ts(2022, 2, 1), "w1"),
    ("h", "renew", ts(2023, 1, 1), ts(2023, 5, 20), "w1"),
    ("i", "register", ts(2023, 1, 1), ts(2024, 1, 1), "w1"),
    ("i", "renew", ts(2023, 1, 2), ts(2025, 1, 1), "w1"),
    ("i", "renew", ts(2023, 1, 3), ts(2026, 1, 1), "w1"),
    ("i", "renew", ts(2023, 1, 4), ts(2026, 6, 1), "w5"),
]


@pytest.fixture(scope="module")
def lifecycle_events(spark):
    rows = []
    for n, (name, kind, t, exp, wallet) in enumerate(LIFECYCLE_ROWS):
        rows.append(
            Row(
                evt_tx_hash=bytes([n]) * 32,
                evt_index=n,
                name_id=name.encode(),
                event_time=t,
                expires_at=exp,
                kind=kind,
                version=4,
                wallet=wallet.encode() if wallet else None,
                base_wei=Decimal(10**16),
                premium_wei=Decimal(0),
            )
        )
    return spark.createDataFrame(rows, schemas.EVENTS)


def test_new_wallets(lifecycle_events):
    got = {
        (r.month, r.new_wallets, r.cumulative_wallets)
        for r in activity.new_wallets_per_month(activity.first_seen_wallets(lifecycle_events)).collect()
    }
    assert got == {
        (month(2022, 1), 2, 2),
        (month(2022, 5), 1, 3),
        (month(2023, 1), 1, 4),
        (month(2023, 4), 1, 5),
    }


WEI = 10**18
CONTROLLERS = {v: bytes([0xC0 + v]) * 20 for v in range(1, 6)}


def _raw(spark, table, rows):
    schema = schemas.schema_of(table)
    full = []
    for n, r in enumerate(rows):
        base = {f.name: None for f in schema.fields}
        base.update(
            evt_tx_hash=(table.encode() + bytes([n])).ljust(32, b"\0"),
            evt_index=n,
            evt_block_number=n,
            evt_tx_from=b"wallet-one",
        )
        base.update(r)
        full.append(tuple(base[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def _wei(eth):
    return Decimal(int(Decimal(str(eth)) * WEI))


@pytest.fixture(scope="module")
def revenue_tables(spark):
    exp = Decimal(int(ts(2030, 1, 1).timestamp()))

    def log(t, version, key="label", **kw):
        return {"evt_block_time": t, "contract_address": CONTROLLERS[version], key: b"n" + bytes([version]),
                "expires": exp, **kw}

    reg_legacy = _raw(spark, "registered_legacy", [log(ts(2024, 11, 5), 3, cost=_wei(1))])
    reg_v4 = _raw(
        spark,
        "registered_v4",
        [
            log(ts(2024, 11, 6), 4, baseCost=_wei(0.5), premium=_wei(0)),
            log(ts(2025, 9, 1), 4, baseCost=_wei(10), premium=None),
        ],
    )
    reg_v5 = _raw(spark, "registered_v5", [log(ts(2024, 11, 7), 5, "labelhash", baseCost=_wei(0.25), premium=_wei(2))])
    ren_legacy = _raw(
        spark,
        "renewed_legacy",
        [
            log(ts(2024, 11, 30, 23, 59, 59), 4, cost=_wei(0.1)),
            log(ts(2024, 12, 1), 4, cost=_wei(99)),
            log(ts(2025, 10, 1), 4, cost=_wei(0.4)),
        ],
    )
    ren_v5 = _raw(spark, "renewed_v5", [log(ts(2024, 12, 2), 5, "labelhash", cost=_wei(0.3))])
    curated = spark.createDataFrame(
        [
            (b"k" * 32, 1, ts(2024, 12, 1), 1, b"n4", _wei(0.2), exp),
            (b"m" * 32, 2, ts(2025, 10, 1), 2, b"n4", _wei(77), exp),
        ],
        schemas.RENEWED_V4_CURATED,
    )
    controllers = spark.createDataFrame(
        [(CONTROLLERS[v], v, "label", v >= 4, ts(2019, 1, 1), None) for v in range(1, 6)],
        schemas.REGISTRAR_CONTROLLERS,
    )
    token = revenue.config.PRICE_TOKEN
    prices = spark.createDataFrame(
        [
            (ts(2024, 11, 1), "ethereum", token, "WETH", 18, 1000.0),
            (ts(2024, 11, 2), "ethereum", token, "WETH", 18, 3000.0),
            (ts(2024, 12, 3), "ethereum", token, "WETH", 18, 4000.0),
            (ts(2025, 9, 3), "ethereum", token, "WETH", 18, 1000.0),
            (ts(2024, 11, 3), "arbitrum", b"\x01" * 20, "WETH", 18, 1.0),
            (ts(2024, 11, 3), "ethereum", b"\x02" * 20, "WETH", 18, 1.0),
        ],
        schemas.TOKEN_PRICES,
    )
    empty_ledger = spark.createDataFrame([], schemas.LEDGER_ENTRIES)
    empty_snapshot = spark.createDataFrame([], schemas.EXPIRY_SNAPSHOT)
    return RegistryTables(reg_legacy, reg_v4, reg_v5, ren_legacy, ren_v5, controllers, curated, prices,
                          empty_ledger, empty_snapshot)


def test_revenue_splice_and_prices(revenue_tables):
    t = revenue_tables
    log = events.unify_events(t)
    pays = events.splice_corrections(log, t.curated)
    tokens = revenue.monthly_token_revenue(pays)
    usd = {r.month: r for r in revenue.revenue_usd_by_category(tokens, revenue.monthly_avg_price(t.prices)).collect()}
    nov, dec, sep, octo = month(2024, 11), month(2024, 12), month(2025, 9), month(2025, 10)
    assert (usd[nov].registration_eth, usd[nov].premium_eth, usd[nov].renewal_eth) == (1.75, 2.0, 0.1)
    assert (usd[nov].registration_usd, usd[nov].premium_usd, usd[nov].renewal_usd) == (3500.0, 4000.0, 200.0)
    assert usd[nov].total_usd == 7700.0
    assert (usd[dec].renewal_eth, usd[dec].total_usd) == (0.5, 2000.0)
    assert (usd[sep].registration_eth, usd[sep].total_usd) == (10.0, 10000.0)
    assert usd[octo].renewal_eth == 0.4 and usd[octo].total_usd is None and usd[octo].renewal_usd is None


def test_actions_and_premium_split(revenue_tables):
    log = events.unify_events(revenue_tables)
    acts = {(r.month, r.category): r.actions for r in activity.actions_per_month(log).collect()}
    assert acts == {
        (month(2024, 11), "Registration"): 2,
        (month(2024, 11), "Premium"): 1,
        (month(2024, 11), "Renewal"): 1,
        (month(2024, 12), "Renewal"): 2,
        (month(2025, 9), "Registration"): 1,
        (month(2025, 10), "Renewal"): 1,
    }
    split = {r.month: (r.base_eth, r.premium_eth, r.total_eth) for r in revenue.premium_proportion(log).collect()}
    assert split == {month(2024, 11): (0.75, 2.0, 2.75), month(2025, 9): (10.0, 0.0, 10.0)}


def test_ledger_filters_and_rounding(spark):
    p = ts(2024, 3, 5)
    rows = [
        (p, "REV", 3211, "x", "ETH", Decimal("1.005"), Decimal("0.001")),
        (p, "REV", 3211, "x", "ETH", Decimal("-1"), Decimal("-0.001")),
        (p, "REV", 3212, "x", "ETH", Decimal("40"), Decimal("0.02")),
        (p, "REV", 3212, "x", "ETH", Decimal("0"), Decimal("5")),
        (p, "CASH", 3211, "x", "ETH", Decimal("7"), Decimal("1")),
        (p, "REV", 9999, "x", "ETH", Decimal("7"), Decimal("1")),
    ]
    df = spark.createDataFrame(rows, schemas.LEDGER_ENTRIES)
    got = {(r.category, r.revenue_usd, r.revenue_eth) for r in ledger.ledger_revenue_per_month(df).collect()}
    assert got == {("Registration", 1.01, 0.001), ("Renewal", 40.0, 0.02)}
    audit = ledger.ledger_dropped_entries_audit(df).first()
    assert (audit.kept_lines, audit.negative_lines, audit.zero_lines, audit.other_lines) == (2, 1, 1, 2)
    assert audit.negative_usd == -1.0


def test_latest_snapshot_takes_each_series_own_last_month(spark):
    active = spark.createDataFrame(
        [(month(2024, 1), 5), (month(2024, 3), 7), (month(2024, 2), 9)],
        "month timestamp_ntz, cumulative_active long",
    )
    wallets = spark.createDataFrame(
        [(month(2023, 12), 4), (month(2024, 5), 11)], "month timestamp_ntz, cumulative_wallets long"
    )
    (row,) = reports.latest_snapshot(active, wallets).collect()
    assert (row.active_month, row.latest_active) == (month(2024, 3), 7)
    assert (row.wallet_month, row.total_wallets) == (month(2024, 5), 11)

    empty = wallets.limit(0)
    (row,) = reports.latest_snapshot(active, empty).collect()
    assert (row.latest_active, row.wallet_month, row.total_wallets) == (7, None, None)


def test_referrer_revenue_per_month(spark):
    # Transaction hashes, referrer addresses and costs invented for the test.
    reg_schema = "evt_tx_hash string, evt_index long, evt_block_time timestamp, baseCost decimal(38,0), premium decimal(38,0), referrer binary"
    ren_schema = "evt_tx_hash string, evt_index long, evt_block_time timestamp, cost decimal(38,0), referrer binary"
    r1, r2 = bytes.fromhex("ab01"), bytes.fromhex("00ff")
    e18 = 10**18
    regs = spark.createDataFrame(
        [
            ("t1", 0, ts(2024, 1, 3), Decimal(e18), Decimal(5 * e18), r1),
            ("t1", 0, ts(2024, 1, 3), Decimal(e18), Decimal(5 * e18), r1),  # stored twice
            ("t2", 1, ts(2024, 1, 31, 23, 59), Decimal(2 * e18), None, r1),
            ("t3", 0, ts(2024, 2, 1), Decimal(3), Decimal(0), None),
        ],
        reg_schema,
    )
    rens = spark.createDataFrame(
        [
            ("t4", 2, ts(2024, 1, 9), Decimal(7), r2),
            ("t5", 0, ts(2024, 2, 9), Decimal(11), None),
            ("t5", 0, ts(2024, 2, 9), Decimal(11), None),  # stored twice
        ],
        ren_schema,
    )
    got = {
        (r.month, r.referrer): (r.registrations, r.renewals, r.registration_wei, r.premium_wei, r.renewal_wei, r.total_wei)
        for r in revenue.referrer_revenue_per_month(regs, rens).collect()
    }
    assert got == {
        (month(2024, 1), "0xab01"): (2, 0, Decimal(3 * e18), Decimal(5 * e18), Decimal(0), Decimal(8 * e18)),
        (month(2024, 1), "0x00ff"): (0, 1, Decimal(0), Decimal(0), Decimal(7), Decimal(7)),
        (month(2024, 2), None): (1, 1, Decimal(3), Decimal(0), Decimal(11), Decimal(14)),
    }
