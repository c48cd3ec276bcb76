"""Uploaded CSV files, scraped JSON lines and CSV export round trips."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os

import pytest
from pyspark.sql import functions as F

from barcast.functions.columns import parse_number
from barcast.operators import bars as B
from barcast.sources import export as EX
from barcast.sources.tables import read_table

FILES_SCHEMA = "file_name string, kind string, written_at timestamp, body string"
T0 = dt.datetime(2025, 1, 1, 12, 0)

# Made-up uploads for the test: a byte-order mark, CRLF endings, lower-case and
# short headers, nan/null fields, a bad month, a short row and a quoted post text.
PRICE_BODY = "﻿Date,Open,High,Low,Close,Adj Close,Volume\r\n2024-01-02,1,2,0.5,1.5,1.4,100\r\n\r\n2024-13-01,1,1,1,1,1,1\r\n2024-01-03,nan,,NULL,1.6,1.5,7\r\n2024-04-08,n/a\r\n2024-01-04,1,1,1,x,1,1\r\n2024-01-05,1,1,1,1.7,1,1.5\r\n2024-01-03,1,1,1,1.8,1,9"
SHORT_BODY = "date,close\n2024-02-01,10\n2024-02-01,11\n"
NO_CLOSE_BODY = "Date,Open\n2024-02-01,10\n"
POST_BODY = 'Date,username,content,sentiment\r\n2024-01-02,a,"Hello, ""world""\nsecond line",0.5\r\n2024-01-03 10:00:00+00:00,b,plain,nan\r\n2024-01-04T10:00:00Z,c,odd date,\r\n2024-01-05,d,too,many,fields\r\n2024-01-05,d,too,many,fields\r\n2024-01-06,e,  spaced  ,0.1\r\n'
TEXT_BODY = "date,username,text\n2024-01-02,a,good\n2024-01-02,a,good\n"


@pytest.fixture(scope="module")
def files(spark):
    rows = [
        ("data/AAA_history.csv", "prices", T0, PRICE_BODY),
        ("data/shared_history.csv", "prices", T0, SHORT_BODY),
        ("data/CCC_history.csv", "prices", T0, NO_CLOSE_BODY),
        ("data/AAA_tweets_processed.csv", "posts", T0, POST_BODY),
        ("data/BBB_tweets.csv", "posts", T0, TEXT_BODY),
    ]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def test_bars_csv_roundtrip(spark, data_root, tmp_path):
    cur = B.current_bars(read_table(spark, os.path.join(data_root, "odd"), "bars"))
    EX.write_per_key_csv(cur, str(tmp_path), "data/{}_history.csv", EX.PRICE_CSV_COLUMNS)
    back = EX.read_price_csvs(spark, f"{tmp_path}/data/*_history.csv")
    key = ["ticker", "date"]
    a = cur.select(*key, *B.PRICE_COLS, "volume")
    assert back.count() == a.count()
    assert back.exceptAll(a).count() == 0 and a.exceptAll(back).count() == 0
    names = sorted(n for n in os.listdir(tmp_path / "data") if not n.startswith("."))
    assert len(names) == cur.select("ticker").distinct().count()
    assert all(n.endswith("_history.csv") for n in names)


def test_numbers_are_decimal_text(spark):
    texts = {"12f": None, "1d": None, " 1.5 ": 1.5, "-2e3": -2000.0, ".5": 0.5, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number("t").alias("n")).collect()
    assert [r["n"] for r in rows] == list(texts.values())


def test_files_of_small_rows_are_written_by_many_tasks(spark, tmp_path):
    # Made-up forecasts: one short row for each of 64 tickers.
    rows = spark.range(64).select(
        F.concat(F.lit("T"), "id").alias("ticker"), F.lit("2024-01-01").cast("date").alias("date"), F.lit(1.5).alias("predicted_close"))
    context = spark.sparkContext
    context.setJobGroup("small-files", "one file per ticker")
    try:
        paths = EX.write_per_key_csv(rows, str(tmp_path), "predictions_{}.csv", EX.FORECAST_CSV_COLUMNS)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    last = max(tracker.getJobIdsForGroup("small-files"))
    assert max(tracker.getStageInfo(s).numTasks for s in tracker.getJobInfo(last).stageIds) > 8
    assert len(set(paths)) == 64 == EX.read_forecast_csvs(spark, f"{tmp_path}/predictions_*.csv").count()


def test_exports_rename_plainly_and_replace_earlier_files(spark, tmp_path, monkeypatch):
    moved, find = [], EX._fs

    class Watched:
        def __init__(self, fs):
            self.fs = fs

        def __getattr__(self, name):
            return getattr(self.fs, name)

        def rename(self, source, target):
            moved.append(target.getName())
            return self.fs.rename(source, target)

    def watched(session, path):
        fs, place = find(session, path)
        return Watched(fs), place

    monkeypatch.setattr(EX, "_fs", watched)
    for price, tickers in ((1.0, ["A", "B"]), (2.0, ["B", "C"])):
        rows = spark.createDataFrame([(t, dt.date(2025, 1, 1), price) for t in tickers], "ticker string, date date, predicted_close double")
        EX.write_per_key_csv(rows, str(tmp_path), "predictions_{}.csv", EX.FORECAST_CSV_COLUMNS)
    assert sorted(moved) == ["predictions_A.csv", "predictions_B.csv", "predictions_C.csv"]
    saved = EX.read_forecast_csvs(spark, f"{tmp_path}/predictions_*.csv").collect()
    assert {r["ticker"]: r["predicted_close"] for r in saved} == {"A": 1.0, "B": 2.0, "C": 2.0}
