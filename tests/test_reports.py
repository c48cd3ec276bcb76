"""Reports and whole runs over stored tables, against plain Python over the same rows."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barcast.operators import posts as P
from barcast.plans import file_jobs, jobs
from barcast.sources.tables import read_table


def _daily(spark, base):
    """Scores and text counts of every ticker-day, by plain Python; posts count once."""
    posts = read_table(spark, base, "posts").withColumn("day", F.date_format("ts", "yyyy-MM-dd")).where("ts is not null")
    days = defaultdict(list)
    for r in {r["post_id"]: r for r in posts.collect()}.values():
        days[r["ticker"], r["day"]].append(r)
    for key, rows in days.items():
        scores = [r["sentiment"] for r in rows if r["sentiment"] is not None and not math.isnan(r["sentiment"])]
        yield key, (sum(scores) / len(scores) if scores else None, sum(r["content"] is not None for r in rows))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sentiment_records_by_ticker_and_range(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    days = dict(_daily(spark, base))
    busiest = max({t for t, _ in days}, key=lambda t: sum(k[0] == t for k in days))
    dates = sorted(d for t, d in days if t == busiest)
    low, high = dates[len(dates) // 4], dates[len(dates) // 2]
    for args in [(), (busiest,), (busiest, low, high), (None, None, low), (None, high), ("no such ticker",)]:
        ticker, start, end = (*args, None, None, None)[:3]
        expected = {k: v for k, v in days.items() if ticker in (None, k[0]) and (start or "") <= k[1] <= (end or "9")}
        rows = jobs.sentiment_api(spark, base, *args).collect()
        assert len(rows) == len(expected)
        for r in rows:
            mean, count = expected[r["ticker"], str(r["day"])]
            record = json.loads(r["record"], parse_constant=pytest.fail)
            assert record == {"Date": str(r["day"]), "sentiment": r["sentiment"], "count": count} and r["count"] == count
            assert r["sentiment"] == (mean if mean is None else pytest.approx(mean, abs=1e-12))


def test_responses_hold_the_saved_forecasts(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    forecasts = defaultdict(list)
    for r in jobs.recursive_linear_forecast(spark, base).orderBy("ticker", "date").collect():
        forecasts[r["ticker"]].append((str(r["date"]), r["predicted_close"]))
    rows = file_jobs.forecast_responses(spark, base).collect()
    assert len(rows) == read_table(spark, base, "tickers").count() and any(r["source"] for r in rows)
    for r in rows:
        expected = forecasts.get(r["ticker"], [])
        assert r["source"] == ("ticker" if expected else None)
        found = [(record["Date"], record["PredictedClose"]) for record in json.loads(r["body"])]
        assert [d for d, _ in found] == [d for d, _ in expected]
        assert [v for _, v in found] == pytest.approx([v for _, v in expected], rel=1e-9)
