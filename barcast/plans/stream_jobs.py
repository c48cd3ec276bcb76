"""Streaming jobs over the stored tables: each reads its table as a file stream,
processes everything available and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.session import scratch_path
from barcast.sources.tables import read_table
from barcast.streaming import ingest as ST


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a stored table (new files in its folder arrive as batches)."""
    schema = read_table(spark, base_dir, name).schema
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    # As a pattern the path may name one file or a folder of part files.
    return r.parquet(f"{base_dir}/{name}.parque[t]")


def stream_bar_upsert(spark, base_dir, out_dir: str | None = None):
    out = out_dir or scratch_path(spark, "bar-stream")
    q = ST.start_bar_upsert(table_stream(spark, base_dir, "bars"), f"{out}/table", f"{out}/_checkpoint")
    q.awaitTermination()
    return ST.read_bar_table(spark, f"{out}/table")


def _ingest_posts(lines: DataFrame, out: str) -> None:
    """Take what ``lines`` offers beyond the progress saved in ``out``; posts and skipped lines are written."""
    queries = [
        ST.start_post_ingest(lines, f"{out}/posts", f"{out}/_checkpoint/posts"),
        ST.start_skipped_counts(lines, f"{out}/skipped", f"{out}/_checkpoint/skipped"),
    ]
    for q in queries:
        q.awaitTermination()


def stream_ingest_posts(spark, base_dir, out_dir: str | None = None):
    out = out_dir or scratch_path(spark, "post-stream")
    _ingest_posts(table_stream(spark, base_dir, "post_lines"), out)
    return ST.read_post_table(spark, f"{out}/posts")


def stream_ingest_posts_restart(spark, base_dir, stop_at: str = "2024-12-01 00:00:00", out_dir: str | None = None):
    """Post ingestion stopped once and restarted from its saved progress.

    The first run is offered the lines scraped before ``stop_at`` (UTC), the second the
    whole table. ``run`` tells which one first saw a post, ``n_lines`` how many lines
    named it over both.
    """
    out = out_dir or scratch_path(spark, "restarted-stream")
    lines = read_table(spark, base_dir, "post_lines")
    early = F.coalesce(F.col("scraped_at") < F.lit(f"{stop_at}+00:00").cast("timestamp"), F.lit(False))
    for arriving in (lines.where(early), lines.where(~early)):
        arriving.write.mode("append").parquet(f"{out}/arrived")
        _ingest_posts(spark.readStream.schema(lines.schema).parquet(f"{out}/arrived"), out)
    posts = ST.read_post_table(spark, f"{out}/posts", with_lines=True)
    early_post = F.col("first_scraped_at") < F.lit(f"{stop_at}+00:00").cast("timestamp")
    return posts.select(*[c for c in posts.columns if c != "n_lines"], F.when(early_post, 1).otherwise(2).alias("run"), "n_lines")


def stream_daily_sentiment(spark, base_dir, out_dir: str | None = None):
    out = out_dir or scratch_path(spark, "sentiment-stream")
    q = ST.start_daily_sentiment(table_stream(spark, base_dir, "post_lines"), read_table(spark, base_dir, "lexicon"),
                                 f"{out}/scored", f"{out}/_checkpoint")
    q.awaitTermination()
    return ST.read_daily_sentiment(spark, f"{out}/scored")
