"""Streaming jobs: restarts from the checkpoint, late and repeated logs."""

import os
import random
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from leaseflow.operators import ledger
from leaseflow.streaming import jobs

import oracle

GRACE = 90


def _batch_intervals(events_list, grace):
    """Intervals by a direct pass over time-ordered events."""
    out = []
    prior_max = None
    last_time = None
    for t, e in sorted(events_list):
        opens = prior_max is None or (prior_max + grace < t and t != last_time)
        if opens:
            out.append([t, t, e])
        else:
            out[-1][1] = max(out[-1][1], t)
            out[-1][2] = max(out[-1][2], e)
        prior_max = e if prior_max is None else max(prior_max, e)
        last_time = t
    return [(s, en) for s, _, en in out]


def test_intervals_merged_in_steps_match_full_pass(spark):
    """Random histories, some with terms that end before they start."""
    rnd = random.Random(7)
    histories = [
        [(t, t + rnd.randint(-50, 400)) for t in rnd.choices(range(2000), k=rnd.randint(1, 12))] for _ in range(400)
    ]
    rows = [(name, t, e, rnd.randrange(3)) for name, history in enumerate(histories) for t, e in history]
    day = "date_add(date '2020-01-01', {}) :: timestamp"
    spans = spark.createDataFrame(rows, "name_id int, t int, e int, step int").selectExpr(
        "name_id", f"{day.format('t')} AS start_time", f"{day.format('e')} AS end_time", "step"
    )
    merged = spans.where("false").drop("step")
    for step in range(3):
        merged = jobs.merge_intervals(merged.unionByName(spans.where(f"step = {step}").drop("step")), GRACE)
    got = defaultdict(list)
    for name, start, end in merged.selectExpr(
        "name_id", "datediff(start_time, '2020-01-01')", "datediff(end_time, '2020-01-01')"
    ).collect():
        got[name].append((start, end))
    for name, history in enumerate(histories):
        assert sorted(got[name]) == _batch_intervals(history, GRACE), history


def _stage_half(src_dir: str, dst_dir: str, table: str, part: int, repeats: int) -> None:
    """Writes the first (part 0) or second (part 1) half of a table as one
    file of the folder ``<table>.parquet``; the second half also repeats some of
    the first half's last rows, as a late, repeated delivery."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    folder = os.path.join(dst_dir, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    half = t.num_rows // 2
    piece = t.slice(0, half) if part == 0 else t.slice(max(half - repeats, 0))
    pq.write_table(piece, os.path.join(folder, f"part-{part}.parquet"))
EVENT_TABLES = ["registered_legacy", "registered_v4", "registered_v5", "renewed_legacy", "renewed_v5"]
