"""Missing trading days against a plain search, and their repair."""

import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from tickbook.operators.bars import daily_history
from tickbook.plans import loads
from tickbook.sources.tables import Tables


def gaps(bars: set) -> set:
    own, present = defaultdict(set), defaultdict(set)
    for isin, day in bars:
        own[isin].add(day)
        present[day].add(isin)
    live = {day: {i for i, days in own.items() if min(days) <= day <= max(days)} for day in present}
    sessions = [day for day in present if 2 * len(present[day]) > len(live[day])]
    return {(isin, day) for day in sessions for isin in live[day] - present[day]}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repair_of_stored_histories(spark, data_dir, workdir, scale):
    root = os.path.join(data_dir, scale)
    t = Tables(spark, root)
    stored = {(r.isin, r.date) for r in daily_history(t.ticks, t.seed_bars).select("isin", "date").collect()}
    rows = pq.read_table(os.path.join(root, "payloads.parquet")).to_pylist()
    archive = {}
    for isin, _, day, *values, snapshot, _ in sorted(brute.history_rows([{**r, "fetched_at": r["fetched_at"].replace(tzinfo=None)} for r in rows]), key=lambda r: r[-2]):
        archive[isin, day] = tuple(values)
    expected = {(*key, *archive.get(key, (None,) * 5), "filled" if key in archive else "missing") for key in gaps(stored)}
    out = [tuple(r) for r in loads.repair_price_history(spark, root, store=workdir).collect()]
    assert expected and len(out) == len(set(out)) and set(out) == expected
    once = sorted(map(tuple, spark.read.parquet(f"{workdir}/seed_bars").collect()), key=repr)
    assert len(once) == sum(r[-1] == "filled" for r in expected)
    assert {tuple(r) for r in loads.repair_price_history(spark, root, store=workdir).collect()} == expected
    assert sorted(map(tuple, spark.read.parquet(f"{workdir}/seed_bars").collect()), key=repr) == once
