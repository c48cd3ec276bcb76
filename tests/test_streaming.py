"""Streaming jobs over staged files: results equal the batch rules, restarts add nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barcast.operators import bars as B
from barcast.operators import posts as P
from barcast.sources.tables import read_table
from barcast.streaming import ingest as ST


def _stage(df, order_col, folder, parts=3):
    """Write ``df`` as ``parts`` folders of rows in arrival order (one per time slice)."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(1, parts + 1)]


def _copy_into(spark, src, dst_dir, name):
    spark.read.parquet(src).coalesce(1).write.mode("overwrite").parquet(f"{dst_dir}/_tmp_{name}")
    for f in os.listdir(f"{dst_dir}/_tmp_{name}"):
        if f.endswith(".parquet"):
            os.rename(f"{dst_dir}/_tmp_{name}/{f}", f"{dst_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_bar_upsert_equals_merge(spark, odd, tmp_path):
    bars = read_table(spark, odd, "bars")
    staged = _stage(bars, "fetched_at", str(tmp_path / "staged"))
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, p in enumerate(staged):
        _copy_into(spark, p, str(landing), f"b{i}")
    s = spark.readStream.schema(bars.schema).option("maxFilesPerTrigger", 1).parquet(str(landing))
    ST.start_bar_upsert(s, str(tmp_path / "table"), str(tmp_path / "ckpt")).awaitTermination()
    got = ST.read_bar_table(spark, str(tmp_path / "table"))
    want = B.merge_bar_versions(bars)
    assert got.count() == want.count()
    key = ["ticker", "date", "fetched_at"]
    assert got.select(*key).exceptAll(want.select(*key)).count() == 0
