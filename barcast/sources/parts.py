"""Stored tables of daily rows, in parts by year and group of tickers.

An update reads and rewrites only the parts that its rows fall into. Spark replaces
each part as a whole, so a stopped update can simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.sources.export import _fs

BUCKETS = 8


def part_columns() -> dict[str, Column]:
    return {"year": F.year("date"), "bucket": F.pmod(F.hash("ticker"), F.lit(BUCKETS))}


def table_exists(spark: SparkSession, folder: str) -> bool:
    fs, path = _fs(spark, folder)
    return bool(fs.exists(path))


def write_parts(rows: DataFrame, folder: str) -> None:
    """Write ``rows``; parts that hold any of them are replaced, others stay."""
    (
        rows.withColumns(part_columns()).repartition("year", "bucket").sortWithinPartitions("year", "bucket", "ticker", "date")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "bucket").parquet(folder)
    )


def read_parts(spark: SparkSession, folder: str, schema: str, of: DataFrame | None = None) -> DataFrame:
    """The stored rows; given rows ``of`` some days, only the parts where those belong."""
    rows = spark.read.schema(f"{schema}, year int, bucket int").parquet(folder)
    if of is not None:
        parts = of.select(*[c.alias(n) for n, c in part_columns().items()]).distinct().collect()  # years x BUCKETS at most
        rows = rows.where(F.concat_ws("-", "year", "bucket").isin([f"{p['year']}-{p['bucket']}" for p in parts]))
    return rows.drop("year", "bucket")
