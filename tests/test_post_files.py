"""Scoring and reporting from uploaded post files: no record is lost."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math
import os
import re

from barcast.plans import file_jobs

# Posts made up for the test: a full record, one without its last field, one with a surplus field.
BODY = "Date,username,content\r\n2024-05-01,ann,good day\r\n2024-05-01,bob\r\n\r\n2024-05-02,cid,bad news,x\r\n,dan,\r\n"


def _tables(spark, folder, files):
    spark.createDataFrame(
        [(n, "posts", dt.datetime(2024, 6, 1), b) for n, b in files.items()], "file_name string, kind string, written_at timestamp, body string"
    ).write.parquet(f"{folder}/csv_files.parquet")
    spark.createDataFrame([("good", 2.0, "word"), ("bad", -2.0, "word")], "token string, valence double, kind string").write.parquet(f"{folder}/lexicon.parquet")
    spark.createDataFrame([("AAAA",), ("BBBB",), ("CCCC",)], "ticker string").write.parquet(f"{folder}/tickers.parquet")


def test_short_and_long_records_are_scored_and_written_back(spark, tmp_path):
    base, out = str(tmp_path / "tables"), str(tmp_path / "out")
    _tables(spark, base, {"data/AAAA_tweets.csv": BODY})
    rows = {r["record_no"]: r["sentiment"] for r in file_jobs.score_post_file_job(spark, base, out_dir=out).collect()}
    assert rows.keys() == {1, 2, 3, 4} and rows[1] > 0 > rows[3] and rows[2] == rows[4] == 0.0
    with open(f"{out}/data/AAAA_tweets_processed.csv", newline="") as f:
        written = list(csv.DictReader(f))
    assert [(r["Date"], r["username"], r["content"]) for r in written] == [
        ("2024-05-01", "ann", "good day"), ("2024-05-01", "bob", ""), ("2024-05-02", "cid", "bad news"), ("", "dan", "")
    ]


def test_report_from_own_and_shared_files(spark, tmp_path):
    base, out = str(tmp_path / "tables"), str(tmp_path / "out")
    scored = "Date,username,content,sentiment\n2024-05-01,a,x,0.5\n2024-05-01,a,x,0.5\n2024-05-01,b,,nan\n2024-05-03,c,y,1e999\nnever,d,z,1\n"
    _tables(spark, base, {"data/AAAA_tweets_processed.csv": scored, "data/shared_tweets_processed.csv": BODY, "data/BBBB_tweets_processed.csv": "content\nx\n"})
    rows = {r["ticker"]: r for r in file_jobs.sentiment_report_job(spark, base, out_dir=out).collect()}
    assert json.loads(rows["AAAA"]["body"]) == [
        {"Date": "2024-05-01", "sentiment": 0.5, "count": 2}, {"Date": "2024-05-03", "sentiment": None, "count": 1}
    ]
    assert rows["AAAA"]["source"] == "ticker" and rows["BBBB"]["source"] == rows["CCCC"]["source"] == "shared"
    assert json.loads(rows["BBBB"]["body"]) == [
        {"Date": "2024-05-01", "sentiment": None, "count": 1}, {"Date": "2024-05-02", "sentiment": None, "count": 1}
    ] == json.loads(rows["CCCC"]["body"])
    assert {f for f in os.listdir(f"{out}/responses") if "=" in f} == {f"ticker={t}" for t in rows}
    fresh = {r["ticker"]: json.loads(r["value"]) for r in spark.read.text(f"{out}/scored-responses").collect()}
    assert fresh["CCCC"][0]["sentiment"] > 0 and fresh["CCCC"][0]["count"] == 1  # newly scored
    part = file_jobs.sentiment_report_job(spark, base, "2024-05-02", "2024-05-02").where("ticker = 'AAAA'").first()
    assert part["body"] == "[]" and part["records"] == []


def test_report_of_stored_files_matches_plain_python(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    bodies = {r["file_name"]: r["body"] for r in spark.read.parquet(f"{base}/csv_files.parquet").collect()}
    for r in file_jobs.sentiment_report_job(spark, base).collect():
        days = {}
        if r["file_name"]:
            records = [f for f in csv.reader(io.StringIO(bodies[r["file_name"]], newline="")) if f]
            header = ["content" if h == "text" else h for h in (h.strip("﻿ ").lower() for h in records[0])]
            for fields in records[1:]:
                row = dict(zip(header, fields))
                if re.match(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}\+00:00)?$", row["date"]):
                    scores, texts = days.setdefault(row["date"][:10], ([], []))
                    score = row.get("sentiment", "")
                    if re.match(r"\s*[+-]?\d", score):
                        scores.append(float(score))
                    if row.get("content"):
                        texts.append(1)
        got = json.loads(r["body"])
        assert [(d["Date"], d["count"]) for d in got] == [(d, len(days[d][1])) for d in sorted(days)]
        for d in got:
            scores = days[d["Date"]][0]
            assert (d["sentiment"] is None) == (not scores)
            assert not scores or math.isclose(d["sentiment"], sum(scores) / len(scores), abs_tol=1e-9)
