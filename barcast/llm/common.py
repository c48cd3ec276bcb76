"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from barcast.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps then start from files that every executor can read, so a lost
    executor never costs more than the tasks it was running.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def task_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def numbered(df: DataFrame, group: str, key: Column, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, as column ``name``.

    A group may hold any share of the rows: its rows are dealt over buckets by the
    hash of ``key``, numbered there, and shifted by the sizes of the buckets before
    (one small row per group and bucket).
    """
    buckets = task_count(df)
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    before = W.partitionBy(group).orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    shifts = (
        dealt.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
        .select(F.col(group).alias("_group"), F.col("_bucket").alias("_at"),
                F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    )
    order = W.partitionBy(group, "_bucket").orderBy(key)
    return (
        dealt.withColumn("_row", F.row_number().over(order) - 1)
        .join(shifts, (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_at")))
        .withColumn(name, (F.col("_row") + F.col("_shift")).cast("long"))
        .drop("_bucket", "_row", "_group", "_at", "_shift")
    )
