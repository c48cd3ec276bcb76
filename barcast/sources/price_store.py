"""The stored price table: one row per (ticker, date), upserted from bar versions.

The latest stamp wins. The table keeps what decides between equal stamps (kind of
source, file name and line), so batches of versions may come in any order, and again,
and always give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators.bars import PRICE_COLS
from barcast.session import scratch_path
from barcast.sources.parts import read_parts, table_exists, write_parts

TABLE_COLS = ("ticker", "date", *PRICE_COLS, "volume", "source", "version_at")
STORED_COLS = (*TABLE_COLS, "file_name", "line_no")
SCHEMA = ("ticker string, date date, " + ", ".join(f"{c} double" for c in PRICE_COLS)
          + ", volume long, source string, version_at timestamp, file_name string, line_no int")


def _winner(versions: DataFrame) -> DataFrame:
    """Per (ticker, date), the version with the latest stamp; of equal ones a file's before
    a fetched one, then the greater file name, then the greater line number.

    An aggregate rather than a window: versions combine map-side before the
    shuffle, so a ticker with many versions never lands whole in one task.
    """
    value_cols = [c for c in versions.columns if c not in ("ticker", "date")]
    order = F.struct("version_at", F.col("source") == "file", "file_name", "line_no")
    best = versions.groupBy("ticker", "date").agg(F.max_by(F.struct(*value_cols), order).alias("_v"))
    return best.select("ticker", "date", *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def price_versions(bars: DataFrame | None = None, file_rows: DataFrame | None = None) -> DataFrame:
    """Versions in the form of the stored table: fetched bars, rows of price files, or both.

    ``bars`` versions are stamped with ``fetched_at``, ``file_rows`` with their file's ``written_at``.
    """
    parts = []
    if bars is not None:
        parts.append(bars.select(
            "ticker", "date", *PRICE_COLS, "volume", F.lit("bars").alias("source"), F.col("fetched_at").alias("version_at"),
            F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no"),
        ))
    if file_rows is not None:
        parts.append(file_rows.select(
            "ticker", "date", *PRICE_COLS, "volume", F.lit("file").alias("source"), F.col("written_at").alias("version_at"),
            "file_name", "line_no",
        ))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def read_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_parts(spark, table_dir, SCHEMA).select(*TABLE_COLS)


def upsert_prices(spark: SparkSession, table_dir: str, versions: DataFrame) -> None:
    """Merge versions (see ``price_versions``) into the stored table, rewriting only the parts they fall into."""
    merged = _winner(versions)
    if table_exists(spark, table_dir):
        new = scratch_path(spark, "new-versions")
        merged.write.parquet(new)
        new_rows = spark.read.schema(merged.schema).parquet(new)
        merged = _winner(read_parts(spark, table_dir, SCHEMA, new_rows).select(*STORED_COLS).unionByName(new_rows.select(*STORED_COLS)))
        # The parts that are read are the ones to be replaced, so the result is written apart first.
        whole = scratch_path(spark, "merged-versions")
        merged.write.parquet(whole)
        merged = spark.read.schema(merged.schema).parquet(whole)
    write_parts(merged, table_dir)
