"""Holders, lookalike names, relayers and wallet summaries against plain searches."""

import datetime as dt
import itertools
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaseflow.operators import lookalikes, relayers
from leaseflow.plans import catalog


def alike(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def slow_lookalikes(rows):
    out = set()
    for name_id, name, holder, since in rows:
        older = [(s, i, n) for i, n, h, s in rows if h != holder and s < since and alike(n, name)]
        if older:
            out.add((name_id, name, len(older), *min(older)[1:]))
    return out


def _plain(row):
    return tuple(bytes(v) if isinstance(v, bytearray) else v for v in row)


def test_lookalikes_match_a_search_of_all_pairs(spark):
    texts = ["", "a", "b", "aa", "ab", "aab", "aba", "abab", "🦊", "🦊🦊", "a🦊", " a", "A", "x" * 300, "x" * 301]
    texts = [*texts, *map("".join, itertools.product("abc", repeat=4)), *["vault"] * 60, *["vaul7"] * 20]
    start = dt.datetime(2020, 1, 1)
    rows = [(b"%d" % k, text, b"%d" % (k * 7 % 11), start + dt.timedelta(hours=k * 13 % 90)) for k, text in enumerate(texts)]
    names = spark.createDataFrame(rows, "name_id binary, name string, holder binary, held_from timestamp").repartition(3)
    got = [_plain(r) for r in lookalikes.lookalike_names(names).collect()]
    assert len(got) > 80 and len(got) == len(set(got)) and set(got) == slow_lookalikes(rows)


def test_long_names_without_a_lookalike_make_no_patterns(spark, monkeypatch):
    written = {}

    def count_rows(df, purpose):
        df = df.localCheckpoint()
        written[purpose] = df.count()
        return df

    monkeypatch.setattr(lookalikes, "write_scratch", count_rows)
    start = dt.datetime(2020, 1, 1)
    # Names made up for the test: long ones that differ everywhere, and two that are alike.
    texts = [*(chr(0x4E00 + k) * 400 for k in range(30)), "long" * 100, "long" * 99 + "lung"]
    rows = [(b"%d" % k, text, b"%d" % k, start + dt.timedelta(days=k)) for k, text in enumerate(texts)]
    names = spark.createDataFrame(rows, "name_id binary, name string, holder binary, held_from timestamp")
    assert [_plain(r) for r in lookalikes.lookalike_names(names).collect()] == [(b"31", texts[31], 1, b"30", texts[30])]
    assert written["name-patterns"] == 2


def test_portfolio_sizes_score_terms_once(spark, tiny):
    # All steps after the match of terms and holders read written tables, not the event log.
    files = catalog.renewal_rate_by_portfolio_size(spark, tiny).inputFiles()
    assert files and not [f for f in files if tiny in f]


def _dense_ranks(pairs):
    nodes = sorted({w for w, _ in pairs} | {o for _, o in pairs})
    place, n = {x: k for k, x in enumerate(nodes)}, len(nodes)
    passed = np.zeros((n, n))
    for (wallet, owner), count in pairs.items():
        passed[place[wallet], place[owner]] = count
    totals = passed.sum(0)
    passed = np.where(totals > 0, passed / np.where(totals > 0, totals, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def test_ranks_match_a_dense_solution(spark):
    # Two wallets that register for each other, a chain, and a sender with many owners.
    pairs = {(b"a", b"b"): 3, (b"b", b"a"): 1, (b"c", b"a"): 2, (b"d", b"c"): 5, (b"e", b"d"): 1}
    pairs |= {(b"s", b"o%d" % k): 1 + k % 3 for k in range(30)} | {(b"a", b"s"): 1}
    relayed = spark.createDataFrame([(*pair, n) for pair, n in pairs.items()], "wallet binary, owner binary, registrations long")
    got = {bytes(r.wallet): r for r in relayers.relayer_rank(relayed).collect()}
    want = _dense_ranks(pairs)
    assert got.keys() == want.keys() and all(got[x].rank == pytest.approx(want[x], rel=1e-4) for x in want)
    assert sum(r.rank for r in got.values()) == pytest.approx(1)
    assert got[b"s"].registrations == sum(n for (w, _), n in pairs.items() if w == b"s") and got[b"o1"].registrations == 0


@pytest.fixture(scope="module")
def wallet_times(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    log = catalog._logs_with_copies(spark, folder, ["wallet", "event_time"]).where("wallet is not null")
    rows = log.select("wallet", F.date_format("event_time", "yyyy-MM").alias("month")).distinct().collect()
    return folder, [(bytes(r.wallet), r.month) for r in rows]


def test_every_range_of_months_is_close(spark, wallet_times):
    folder, rows = wallet_times
    got = {(str(r.first_month)[:7], str(r.last_month)[:7]): r.approx_wallets for r in catalog.wallets_in_any_period(spark, folder).collect()}
    months = sorted({m for _, m in rows})
    by_month = {m: {w for w, x in rows if x == m} for m in months}
    for k, first in enumerate(months):
        seen = set()
        for last in months[k:]:
            seen |= by_month[last]
            assert got.pop((first, last)) == pytest.approx(len(seen), rel=0.05)
    assert not got


def test_every_pair_of_years_is_close(spark, wallet_times):
    folder, rows = wallet_times
    years = {}
    for wallet, month in rows:
        years.setdefault(int(month[:4]), set()).add(wallet)
    got = {(r.year, r.later_year): r for r in catalog.wallets_kept_between_periods(spark, folder).collect()}
    assert got.keys() == set(itertools.combinations(sorted(years), 2))
    for (year, later), r in got.items():
        assert r.year_wallets == pytest.approx(len(years[year]), rel=0.03)
        assert r.kept_wallets == pytest.approx(len(years[year] & years[later]), abs=0.03 * len(years[year] | years[later]))


def test_half_life_of_made_up_premiums(spark):
    from leaseflow.operators import payments

    start, rows, leases = dt.datetime(2024, 1, 1), [], []
    for k in range(20):
        again = start + dt.timedelta(days=190 + k / 2)
        leases += [(b"%d" % k, 1, start, start + dt.timedelta(days=100)), (b"%d" % k, 2, again, again + dt.timedelta(days=365))]
        rows.append((b"%d" % k, again, "register", 4, Decimal(int(10**20 * 2 ** (-k / 2 / 1.5)))))
    log = spark.createDataFrame(rows, "name_id binary, event_time timestamp, kind string, version int, premium_wei decimal(38,0)")
    intervals = spark.createDataFrame(leases, "name_id binary, interval_id long, start_time timestamp, end_time timestamp")
    prices = spark.createDataFrame([(dt.datetime(2024, 7, 1), 2.0)], "month timestamp, avg_price_usd double")
    row = payments.premium_half_life(log, intervals, prices).collect()[0]
    assert (row.version, row.registrations) == (4, 20)
    assert row.half_life_days == pytest.approx(1.5) and row.start_usd == pytest.approx(200)


def test_cohorts_bring_in_all_that_wallets_spend(spark, sf001):
    rows = catalog.wallet_cohort_revenue(spark, sf001).collect()
    wallets = catalog.wallet_activity_summary(spark, sf001).agg(F.sum("spent_wei"), F.count("*")).first()
    assert sum(r.spent_wei for r in rows) == wallets[0]
    assert sum(r.wallets for r in rows if r.months_since == 0) == wallets[1]


def test_drivers_add_up_to_the_change(spark, sf001):
    rows = catalog.revenue_change_drivers(spark, sf001).collect()
    known = [r for r in rows if r.change_usd is not None]
    assert len(known) > 50
    for r in known:
        assert r.from_payments_usd + r.from_size_usd + r.from_price_usd == pytest.approx(r.change_usd, abs=1e-6)
    usd = {r.month: r.total_usd for r in catalog.revenue_usd_by_category(spark, sf001).collect()}
    months = sorted(usd)
    for before, month in zip(months, months[1:]):
        change = next((r.change_usd for r in known if r.month == month), None)
        if change is not None:
            assert change == pytest.approx(usd[month] - usd[before], abs=0.011)
