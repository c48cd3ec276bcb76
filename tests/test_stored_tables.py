"""Stored tables that updates change in part: training rows and prices."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from barcast.operators.features import FEATURE_COLS
from barcast.plans import jobs
from barcast.sources import price_store as PS


def _table(df):
    return {(r["ticker"], r["date"]): [r[c] for c in (*FEATURE_COLS, "label")] for r in df.collect()}


@pytest.mark.parametrize("folder,since", [("sf0.01", "2024-12-01"), ("odd", "2024-12-01"), ("odd", "2019-06-01")])
def test_refresh_equals_a_new_table(spark, data_root, tmp_path, folder, since):
    base, stored = os.path.join(data_root, folder), str(tmp_path / "training")
    changes = jobs.refresh_training_table_job(spark, base, since, stored).collect()
    bars, posts = jobs.bars_and_posts(spark, base)
    known = bars.where(F.col("fetched_at") < F.lit(since).cast("timestamp"))
    old = _table(jobs.FT.training_table(jobs.FT.merge_sentiment_versions(known, jobs.P.daily_sentiment(posts))))
    new = _table(jobs.training(spark, base))
    expected = {}
    for key in old.keys() | new.keys():
        if key not in old:
            expected[key] = "added"
        elif key not in new:
            expected[key] = "removed"
        elif any(abs(a - b) > 1e-6 * (1 + abs(new[key][-1])) for a, b in zip(old[key], new[key])):
            expected[key] = "changed"
    assert {(r["ticker"], r["date"]): r["change"] for r in changes} == expected and len(changes) == len(expected)
    assert set(expected.values()) >= ({"added", "changed"} if old else {"added"})
    refreshed = _table(jobs.stored_training_table(spark, stored))
    assert refreshed.keys() == new.keys()
    assert all(math.isclose(a, b, abs_tol=1e-5 * (1 + abs(new[k][-1]))) for k in new for a, b in zip(refreshed[k], new[k]))
    before = {f: os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(stored) for f in fs}
    assert jobs.refresh_training_table_job(spark, base, since, stored).count() == 0
    assert before == {f: os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(stored) for f in fs}


def test_upsert_leaves_other_parts_alone(spark, tmp_path):
    row = "'{}' AS ticker, DATE'{}' AS date, 1D AS open, 1D AS high, 1D AS low, {}D AS close, 1D AS adj_close, 5L AS volume, TIMESTAMP'2024-01-{}' AS fetched_at"
    versions = lambda *rows: PS.price_versions(bars=spark.sql(" UNION ALL ".join("SELECT " + row.format(*r) for r in rows)))
    folder = str(tmp_path / "prices")
    files = lambda year: {f for d, _, fs in os.walk(folder) for f in fs if f"year={year}" in d}
    PS.upsert_prices(spark, folder, versions(("AAAA", "2022-03-01", 1, "02"), ("AAAA", "2023-03-01", 2, "02")))
    old = files(2022), files(2023)
    PS.upsert_prices(spark, folder, versions(("AAAA", "2023-03-01", 3, "05"), ("AAAA", "2023-03-02", 4, "01")))
    assert files(2022) == old[0] and files(2023) != old[1]
    assert sorted(r["close"] for r in PS.read_prices(spark, folder).collect()) == [1.0, 3.0, 4.0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_macd_equals_a_direct_recursion(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    closes = jobs.current(spark, base).where("close IS NOT NULL").orderBy("ticker", "date").collect()
    expected, ticker = {}, None
    for r in closes:
        if r["ticker"] != ticker:
            ticker, fast, slow, signal = r["ticker"], r["close"], r["close"], 0.0
        fast += (r["close"] - fast) * 2 / 13
        slow += (r["close"] - slow) * 2 / 27
        signal += (fast - slow - signal) * 2 / 10
        expected[ticker, r["date"]] = (fast - slow, signal)
    rows = jobs.macd(spark, base).collect()
    assert len(rows) == len(expected)
    for r in rows:
        m, s = expected[r["ticker"], r["date"]]
        assert math.isclose(r["macd"], m, abs_tol=1e-9 + 1e-9 * abs(m)) and math.isclose(r["signal"], s, abs_tol=1e-7)
        assert math.isclose(r["hist"], m - s, abs_tol=1e-7)
