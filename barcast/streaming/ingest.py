"""Structured Streaming jobs: bar upserts, post ingestion and running daily sentiment.

Each query writes through ``foreachBatch`` into a folder of per-batch outputs
named by the micro-batch id (``batch=000000042``). A replayed batch after a
restart overwrites its own folder, and the streaming checkpoint records which
input was consumed, so nothing is lost or applied twice. Readers fold the
per-batch outputs into the current table with order-independent rules (latest
stamp wins, first arrival wins, counts add), so the folding can run at any time
and compaction is just writing the folded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barcast.operators.bars import VERSION_COLS, latest_versions
from barcast.sources import scraped as SC
from barcast.sources.export import _fs
from barcast.operators import sentiment as SN
from barcast.functions.columns import utc_day


def _batch_dir(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/batch={batch_id:09d}"


def _committed(spark: SparkSession, table_dir: str) -> list[str]:
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(name)
    return sorted(out)


def read_batches(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """Union of committed batch outputs (optionally only those with id < ``before``)."""
    names = _committed(spark, table_dir)
    if before is not None:
        names = [n for n in names if int(n.split("=")[1]) < before]
    if not names:
        return None
    return spark.read.parquet(*[f"{table_dir}/{n}" for n in names])


def _start(stream: DataFrame, handler, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    return w.start()


# --- bar versions -------------------------------------------------------------


def start_bar_upsert(versions: DataFrame, table_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Upsert a stream of bar versions into ``table_dir`` (latest ``fetched_at`` wins)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        latest_versions(batch.select(*VERSION_COLS)).write.mode("overwrite").parquet(_batch_dir(table_dir, batch_id))

    return _start(versions, handle, checkpoint_dir, once)


def read_bar_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The price table: per (ticker, date) the latest version over all batches."""
    rows = read_batches(spark, table_dir)
    if rows is None:
        return spark.createDataFrame([], "ticker string, date date, open double, high double, low double, "
                                         "close double, adj_close double, volume bigint, fetched_at timestamp")
    return latest_versions(rows)


# --- posts from scraped lines ----------------------------------------------------

POST_SCHEMA = "post_id bigint, ticker string, ts timestamp, username string, content string, first_scraped_at timestamp"


def start_post_ingest(lines: DataFrame, table_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Parse a stream of scraped lines into a posts table.

    Each micro-batch writes its own first arrival of every post id and how many lines
    named it; readers keep the earliest arrival over all batches, in whatever order
    the lines came.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        SC.first_arrivals(SC.parse_scraped_lines(batch), count="n_lines").write.mode("overwrite").parquet(
            _batch_dir(table_dir, batch_id)
        )

    return _start(lines, handle, checkpoint_dir, once)


def start_skipped_counts(lines: DataFrame, counts_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Per micro-batch and ticker, the number of lines that were not JSON objects."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        SC.skipped_line_counts(batch).write.mode("overwrite").parquet(_batch_dir(counts_dir, batch_id))

    return _start(lines, handle, checkpoint_dir, once)


def _earliest(rows: DataFrame, *others) -> DataFrame:
    """One row per post id over all batches: the least (first_scraped_at, ticker)."""
    kept = [c for c in rows.columns if c not in ("post_id", "n_lines")]
    first = F.min_by(F.struct(*kept), F.struct("first_scraped_at", "ticker")).alias("_first")
    return rows.groupBy("post_id").agg(first, *others).select(
        "post_id", *[f"_first.{c}" for c in kept], *[c for c in ("n_lines",) if others]
    )


def read_post_table(spark: SparkSession, table_dir: str, with_lines: bool = False) -> DataFrame:
    """The posts table, one row per post id; ``with_lines`` adds ``n_lines``, the lines that named it."""
    rows = read_batches(spark, table_dir)
    if rows is None:
        return spark.createDataFrame([], POST_SCHEMA + (", n_lines bigint" if with_lines else ""))
    return _earliest(rows, *([F.sum("n_lines").alias("n_lines")] if with_lines else []))


def start_daily_sentiment(lines: DataFrame, lexicon: DataFrame, scored_dir: str, checkpoint_dir: str,
                          once: bool = True) -> StreamingQuery:
    """Score a stream of scraped lines for running daily sentiment, late posts included.

    Each micro-batch writes the scores of its own posts without their texts.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = SN.with_scores(SC.first_arrivals(SC.parse_scraped_lines(batch)), lexicon)
        scored.select("post_id", "ticker", "ts", "first_scraped_at", "sentiment").write.mode("overwrite").parquet(
            _batch_dir(scored_dir, batch_id)
        )

    return _start(lines, handle, checkpoint_dir, once)


def read_daily_sentiment(spark: SparkSession, scored_dir: str) -> DataFrame:
    """Posts and mean score per ticker and UTC day; every post counts once, at its first arrival."""
    rows = read_batches(spark, scored_dir)
    if rows is None:
        return spark.createDataFrame([], "ticker string, day date, n_posts bigint, sentiment double")
    return _earliest(rows).where(F.col("ts").isNotNull()).groupBy("ticker", utc_day("ts").alias("day")).agg(
        F.count("*").alias("n_posts"), F.avg("sentiment").alias("sentiment")
    )
