"""Readers for the stored Parquet tables.

Each table lives in ``{base_dir}/{name}.parquet``. Readers only declare the scan;
column pruning and filter pushdown are left to Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("tickers", "bars", "posts", "post_lines", "lexicon", "csv_files", "forecasts")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one stored table."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bars")


def read_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "posts")


def read_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tickers")


def read_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lexicon")


def read_post_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "post_lines")


def read_csv_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "csv_files")
