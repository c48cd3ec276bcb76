"""Hand-checkable series cases: a 15-day ramp of closes 100..114 and odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barcast.operators import bars as B
from barcast.operators import features as FT
from barcast.operators import posts as P
from barcast.operators import sequences as SQ

START = dt.date(2024, 1, 1)
VERSION_SCHEMA = ("ticker string, date date, open double, high double, low double, close double, "
                  "adj_close double, volume bigint, fetched_at timestamp")


def ramp_rows(ticker="RAMP", n=15, base=100.0):
    t = dt.datetime(2024, 2, 1)
    return [(ticker, START + dt.timedelta(days=i), base + i, base + i, base + i, base + i, base + i, 1000, t)
            for i in range(n)]


@pytest.fixture(scope="module")
def ramp(spark):
    # Made-up bars: two interleaved tickers at very different price levels, shuffled.
    rows = ramp_rows() + ramp_rows("BIGX", 15, 5000.0)
    rows = rows[::2] + rows[1::2]
    return B.current_bars(spark.createDataFrame(rows, VERSION_SCHEMA))


@pytest.fixture(scope="module")
def ramp_posts(spark):
    # Made-up posts: one on each of the first five days of the ramp.
    scores = [0.8, -0.3, 0.5, -0.9, 0.2]
    rows = [(i + 1, "RAMP", dt.datetime(2024, 1, 1 + i, 12, 0), "u", "text", s) for i, s in enumerate(scores)]
    return spark.createDataFrame(rows, "post_id long, ticker string, ts timestamp, username string, content string, sentiment double")


def _by_date(df, ticker="RAMP"):
    return {r["date"]: r for r in df.where(F.col("ticker") == ticker).collect()}


def test_merge_sentiment_keeps_rows(ramp, ramp_posts):
    m = FT.merge_sentiment(ramp, P.daily_sentiment(ramp_posts))
    rows = _by_date(m)
    assert len(rows) == 15
    assert [rows[START + dt.timedelta(days=i)]["sentiment"] for i in range(15)] == [0.8, -0.3, 0.5, -0.9, 0.2] + [0.0] * 10


def test_lags_and_rolling(ramp):
    last = _by_date(FT.with_features(FT.neutral_sentiment(ramp)))[dt.date(2024, 1, 15)]
    assert [last[f"close_lag_{k}"] for k in range(1, 6)] == [113, 112, 111, 110, 109]
    assert last["close_roll_mean_3"] == pytest.approx(113)
    assert last["close_roll_mean_7"] == pytest.approx(111)
    assert last["close_roll_mean_14"] == pytest.approx(107.5)
    assert last["close_roll_std_3"] == pytest.approx(1.0)
    assert last["close_roll_std_7"] == pytest.approx(2.160247, abs=1e-6)
    assert last["close_roll_std_14"] == pytest.approx(4.183300, abs=1e-6)


def test_training_table_ramp(ramp):
    t = FT.training_table(FT.neutral_sentiment(ramp)).where("ticker = 'RAMP'").orderBy("date").collect()
    assert [r["date"] for r in t] == [dt.date(2024, 1, 14), dt.date(2024, 1, 15)]
    assert [r["label"] for r in t] == [113, 114]
    assert all(r["sentiment"] == 0.0 for r in t)


def test_pct_change_and_sma(ramp):
    pc = _by_date(FT.pct_change(ramp))
    assert pc[START]["pct_change"] == 0.0
    assert pc[START + dt.timedelta(days=1)]["pct_change"] == pytest.approx(0.01)
    assert pc[START + dt.timedelta(days=2)]["pct_change"] == pytest.approx(0.009901, abs=1e-6)
    sma = _by_date(FT.sma_backfilled(ramp))
    assert [sma[START + dt.timedelta(days=i)]["sma_5"] for i in range(15)] == pytest.approx([102] * 5 + list(range(103, 113)))


def test_scaler_and_sequences(ramp):
    feats = SQ.sequence_features(FT.neutral_sentiment(ramp))
    stats = {(r["ticker"], r["feature"]): r for r in SQ.fit_scaler(feats).collect()}
    assert stats[("RAMP", "close")]["mean"] == pytest.approx(107)
    assert stats[("RAMP", "close")]["scale"] == pytest.approx(4.320494, abs=1e-6)
    assert stats[("RAMP", "sentiment")]["scale"] == 1.0
    samples = SQ.sequences(feats, 10).where("ticker = 'RAMP'")
    split = SQ.chronological_split(samples).orderBy("date").collect()
    assert [r["label"] for r in split] == [110, 111, 112, 113, 114]
    assert [r["split"] for r in split] == ["train"] * 4 + ["validation"]
    scaled = {r["date"]: r["close"] for r in SQ.apply_scaler(feats, SQ.scaler_stats(feats)).where("ticker = 'RAMP'").collect()}
    assert [x[0] for x in split[0]["seq"]] == pytest.approx([scaled[START + dt.timedelta(days=i)] for i in range(10)])
    assert SQ.sequences(feats, 20).count() == 0


def test_expanding_folds_sizes(ramp):
    folds = SQ.expanding_folds(ramp.where("ticker = 'RAMP'").select("ticker", "date"))
    sizes = {(r["fold"], r["split"]): r["n"] for r in folds.groupBy("fold", "split").agg(F.count("*").alias("n")).collect()}
    assert [sizes[(i, "train")] for i in range(3)] == [6, 9, 12]
    assert [sizes[(i, "test")] for i in range(3)] == [3, 3, 3]


def test_daily_sentiment_rules(spark):
    # Made-up posts: a repeated post, NaN score, null content, null timestamp, midnight and late times.
    rows = [
        (1, "A", dt.datetime(2024, 3, 1, 0, 0), "u", "x", 1.0),
        (1, "A", dt.datetime(2024, 3, 1, 0, 0), "u", "x", 1.0),
        (2, "A", dt.datetime(2024, 3, 1, 23, 59), "u", None, 1.0),
        (3, "A", dt.datetime(2024, 3, 1, 9, 0), "u", "", float("nan")),
        (4, "A", None, "u", "y", -1.0),
        (5, "A", dt.datetime(2024, 3, 2, 1, 0), "u", "z", None),
    ]
    df = spark.createDataFrame(rows, "post_id long, ticker string, ts timestamp, username string, content string, sentiment double")
    d = {r["day"]: r for r in P.daily_sentiment(df).collect()}
    assert d[dt.date(2024, 3, 1)]["sentiment"] == 1.0 and d[dt.date(2024, 3, 1)]["count"] == 2
    assert d[dt.date(2024, 3, 2)]["sentiment"] is None and d[dt.date(2024, 3, 2)]["count"] == 1
    full = {r["day"]: r["sentiment"] for r in P.resample_daily(df).collect()}
    assert len(full) == 2


def brute_recursion(closes, feats0, weights, days):
    """Direct recursion: slide closes, rebuild features when the window is complete."""
    import statistics

    c, f, out = list(closes), dict(feats0), []
    for _ in range(days):
        p = sum(w * f[k] for k, w in weights.items())
        out.append(p)
        c = c[1:] + [p]
        if all(x is not None for x in c):
            f = {"sentiment": 0.0}
            for k in range(1, 6):
                f[f"close_lag_{k}"] = c[-1 - k]
            for n in (3, 7, 14):
                f[f"close_roll_mean_{n}"] = sum(c[-n:]) / n
                f[f"close_roll_std_{n}"] = statistics.stdev(c[-n:])
    return out


def test_latest_versions_are_taken_whole_and_without_sorting(spark):
    # Made-up versions of one bar: the later one lacks a close and has a NaN open.
    old = ("GAPS", START, 1.0, 1.0, 1.0, 1.0, 1.0, 10, dt.datetime(2024, 2, 1))
    new = ("GAPS", START, float("nan"), 2.0, 2.0, None, 2.0, None, dt.datetime(2024, 2, 2))
    bars = spark.createDataFrame([new, old], VERSION_SCHEMA)
    daily = spark.createDataFrame([("GAPS", START, 0.5), ("GAPS", START + dt.timedelta(days=1), 0.1)],
                                  "ticker string, day date, sentiment double")
    current, merged = B.current_bars(bars), FT.merge_sentiment_versions(bars, daily)
    expected = ("GAPS", START, None, 2.0, 2.0, None, 2.0, None)
    assert [tuple(r) for r in current.collect()] == [expected]
    assert [tuple(r) for r in merged.collect()] == [(*expected, 0.5)]
    for rows in (current, merged):
        assert "SortAggregate" not in rows._jdf.queryExecution().toString()
