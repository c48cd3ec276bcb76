"""Nothing is lost on long fields, folder tables, small output files or odd terms."""

from __future__ import annotations

import datetime as dt

from barcast.operators import posts as P
from barcast.plans import jobs, stream_jobs
from barcast.sources import export as EX

NOON = dt.datetime(2024, 1, 2, 12)


def test_streams_read_folder_tables(spark, sf001, tmp_path):
    bars = spark.read.parquet(f"{sf001}/bars.parquet").limit(2000)
    bars.repartition(2).write.parquet(f"{tmp_path}/bars.parquet")
    streamed = stream_jobs.stream_bar_upsert(spark, str(tmp_path))
    assert streamed.count() == jobs.merge_bar_versions(spark, str(tmp_path)).count() > 0


def test_exports_keep_all_records_and_spaces(spark, tmp_path):
    rows = spark.createDataFrame([("AAAA", i, "  spaced  ") for i in range(50)], "ticker string, date int, content string")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 10)
    try:
        (path,) = EX.write_per_key_csv(rows, str(tmp_path), "{}.csv", [("date", "Date"), ("content", "content")])
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    lines = open(path.removeprefix("file:")).read().splitlines()
    assert len(lines) == 51 and lines[1].endswith("  spaced  ")


def test_terms_match_with_punctuation_and_accents(spark):
    posts = spark.createDataFrame(  # posts made up for the test
        [(1, "AAAA", NOON, "u", "Bought BRK.B today", None), (2, "AAAA", NOON, "u", "brk a", None), (3, "AAAA", NOON, "u", "CAFÉ", None)],
        "post_id long, ticker string, ts timestamp, username string, content string, sentiment double",
    )
    terms = spark.createDataFrame([("BRK.B",), ("café",)], "term string")
    found = {(r["term"], r["post_id"]) for r in P.term_matches(posts, terms).collect()}
    assert found == {("BRK.B", 1), ("café", 3)}
    assert [r["post_id"] for r in P.search_posts(posts, "café").collect()] == [3]
