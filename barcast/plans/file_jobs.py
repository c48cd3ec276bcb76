"""Jobs over files: uploaded CSV ingestion, per-ticker CSV export and re-import,
scraped-line parsing, and upserts into the stored price table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import reports as R
from barcast.operators import sentiment as SN
from barcast.plans import jobs as J
from barcast.session import scratch_path, written
from barcast.sources import export as EX
from barcast.sources import price_store as PS
from barcast.sources import scraped as SC
from barcast.sources import uploads as UP
from barcast.sources.tables import read_table


def infer_csv_types(spark, base_dir):
    return UP.infer_csv_types(read_table(spark, base_dir, "csv_files"))


def ingest_price_files(spark, base_dir, out_dir: str | None = None):
    """Typed bars from uploaded price files; valid rows and the quarantine are written."""
    valid, quarantine = UP.ingest_price_files(read_table(spark, base_dir, "csv_files"))
    out = out_dir or scratch_path(spark, "ingested-prices")
    valid.write.mode("overwrite").parquet(f"{out}/prices")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return valid.select(*UP.PRICE_ROW_COLS)


def ingest_post_files(spark, base_dir, out_dir: str | None = None):
    """Typed posts from uploaded post files; valid rows and the quarantine are written."""
    valid, quarantine = UP.ingest_post_files(read_table(spark, base_dir, "csv_files"))
    out = out_dir or scratch_path(spark, "ingested-posts")
    valid.write.mode("overwrite").parquet(f"{out}/posts")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return valid


SHARED_POST_FILE = "data/shared_tweets_processed.csv"


def post_sources(tickers: DataFrame, files: DataFrame, shared: str = SHARED_POST_FILE) -> DataFrame:
    """Per ticker: its own processed post file if usable, else the shared one, else none.

    A file is usable when its header has a Date column. The shared file's
    usability is one value, attached to every ticker without a join on a hot key.
    """
    first = F.regexp_replace(F.substring_index("body", "\n", 1), "^\\ufeff|\r$", "")
    name = lambda h: F.lower(F.trim(F.regexp_replace(h, '^\\s*"(.*)"\\s*$', "$1")))
    usable = files.select(
        "file_name",
        F.exists(F.split(first, ",", -1), lambda h: name(h) == "date").alias("ok"),
    ).where("ok")
    shared_ok = usable.where(F.col("file_name") == shared).select(F.count(F.lit(1)) > 0).scalar()
    own = usable.select(F.col("file_name").alias("_own"))
    t = tickers.select("ticker")
    j = t.join(own, F.concat(F.lit("data/"), t["ticker"], F.lit("_tweets_processed.csv")) == own["_own"], "left")
    j = j.withColumn("_shared", shared_ok)
    file_name = F.when(F.col("_own").isNotNull(), F.col("_own")).when(F.col("_shared"), F.lit(shared))
    source = F.when(F.col("_own").isNotNull(), F.lit("ticker")).when(F.col("_shared"), F.lit("shared"))
    return j.select("ticker", file_name.alias("file_name"), source.alias("source"))


def resolve_post_source(spark, base_dir, shared: str = SHARED_POST_FILE):
    return post_sources(read_table(spark, base_dir, "tickers"), read_table(spark, base_dir, "csv_files"), shared)


def sentiment_report_job(spark, base_dir, start: str | None = None, end: str | None = None, out_dir: str | None = None):
    """The answer to a sentiment request for every ticker, from its processed post file or the shared one.

    Responses are written as one JSON file per ticker; those from the files that scoring
    writes now are written beside them.
    """
    out = out_dir or scratch_path(spark, "sentiment-report")
    tickers, files = read_table(spark, base_dir, "tickers"), read_table(spark, base_dir, "csv_files")

    def answer(post_files: DataFrame, folder: str) -> DataFrame:
        records = UP.all_post_records(post_files)
        report = written(R.sentiment_responses(post_sources(tickers, post_files), records, start, end), "sentiment-responses")
        write_responses(report, f"{out}/{folder}")
        return report

    report = answer(files, "responses")
    score_post_file_job(spark, base_dir, out_dir=f"{out}/scored")
    answer(UP.read_post_files(spark, f"{out}/scored/data/*_tweets_processed.csv"), "scored-responses")
    return report


def bars_csv_roundtrip(spark, base_dir, out_dir: str | None = None):
    """Export current bars to data/{TICKER}_history.csv and read the files back."""
    out = out_dir or scratch_path(spark, "bars-csv")
    EX.write_per_key_csv(J.current(spark, base_dir), out, "data/{}_history.csv", EX.PRICE_CSV_COLUMNS)
    return EX.read_price_csvs(spark, f"{out}/data/*_history.csv")


def forecast_csv_roundtrip(forecasts: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write forecasts as predictions_{TICKER}.csv and read the saved forecasts back."""
    spark = forecasts.sparkSession
    out = out_dir or scratch_path(spark, "forecast-csv")
    EX.write_per_key_csv(forecasts, out, "predictions_{}.csv", EX.FORECAST_CSV_COLUMNS)
    return saved_forecasts(spark, out)


def saved_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts saved by the forecast jobs (``predictions_{TICKER}.csv`` in ``folder``)."""
    return EX.read_forecast_csvs(spark, f"{folder.rstrip('/')}/predictions_*.csv")


def saved_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the forecast files that a forecast job left in ``folder``, with file name and time."""
    return EX.read_forecast_lines(spark, f"{folder.rstrip('/')}/predictions*.csv")


def forecast_responses(spark, base_dir, out_dir: str | None = None):
    """The JSON array of forecasts for every ticker, read from the files that the linear forecast saved."""
    out = out_dir or scratch_path(spark, "forecast-csv")
    EX.write_per_key_csv(J.recursive_linear_forecast(spark, base_dir), out, "predictions_{}.csv", EX.FORECAST_CSV_COLUMNS)
    report = R.forecast_report(read_table(spark, base_dir, "tickers"), saved_files(spark, out))
    return report.select("ticker", "source", "body")


def write_responses(report: DataFrame, folder: str) -> None:
    """One JSON file per ticker, in ``folder/ticker={TICKER}``."""
    bodies = report.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.first("body").alias("body"))
    bodies.repartition(EX.writers(bodies.sparkSession), "ticker").write.mode("overwrite").partitionBy("ticker").text(folder)


def forecast_vs_actual(spark, base_dir, out_dir: str | None = None):
    """Error of past forecasts per ticker and horizon step; the pairs behind it are written."""
    out = out_dir or scratch_path(spark, "forecast-pairs")
    pairs = R.forecast_pairs(read_table(spark, base_dir, "forecasts"), J.current(spark, base_dir))
    pairs.write.mode("overwrite").parquet(out)
    return R.forecast_errors(spark.read.schema(pairs.schema).parquet(out))


def fetch_history_job(spark, base_dir, as_of: str = "2024-12-31", tickers: list[str] | None = None,
                      out_dir: str | None = None):
    """Last ten years of current bars before ``as_of``, exported as one CSV per ticker."""
    out = out_dir or scratch_path(spark, "history")
    rows = J.fetch_history(spark, base_dir, as_of, tickers)
    rows.write.mode("overwrite").parquet(f"{out}/bars")
    saved = spark.read.parquet(f"{out}/bars")
    EX.write_per_key_csv(saved, out, "data/{}_history.csv", EX.PRICE_CSV_COLUMNS)
    return saved


def score_post_file_job(spark, base_dir, method: str = "compound", out_dir: str | None = None):
    """Score every record of each uploaded post file and write processed files back."""
    files = read_table(spark, base_dir, "csv_files")
    scored = written(SN.with_scores(UP.all_post_records(files), read_table(spark, base_dir, "lexicon"), method), "scored-records")
    out = out_dir or scratch_path(spark, "processed-posts")
    name = F.concat(F.coalesce(F.col("ticker"), F.lit("shared")), F.lit("_tweets_processed.csv"))
    export = scored.select(name.alias("_file"), "record_no", F.col("date_text"), "username", "content", "sentiment")
    EX.write_per_key_csv(export, out, "data/{}", EX.POST_CSV_COLUMNS, key="_file", order="record_no")
    return scored.select("file_name", "record_no", "sentiment")


def upsert_price_files(spark, base_dir, table_dir: str | None = None):
    """The price table after upserts of the fetched bars and of the bars in uploaded files; latest stamp wins.

    Rejected lines are written beside it.
    """
    table_dir = table_dir or scratch_path(spark, "price-table")
    valid, quarantine = UP.ingest_price_files(read_table(spark, base_dir, "csv_files"))
    PS.upsert_prices(spark, table_dir, PS.price_versions(bars=read_table(spark, base_dir, "bars")))
    PS.upsert_prices(spark, table_dir, PS.price_versions(file_rows=valid.where(F.col("ticker").isNotNull())))
    quarantine.write.mode("overwrite").parquet(f"{table_dir}-quarantine")
    return PS.read_prices(spark, table_dir)


def parse_scraped_lines(spark, base_dir, out_dir: str | None = None):
    lines = read_table(spark, base_dir, "post_lines")
    out = out_dir or scratch_path(spark, "scraped-posts")
    SC.skipped_line_counts(lines).write.mode("overwrite").parquet(f"{out}/skipped")
    posts = SC.parse_scraped_lines(lines)
    posts.write.mode("overwrite").parquet(f"{out}/posts")
    return spark.read.schema(posts.schema).parquet(f"{out}/posts")


def parse_post_dates(spark, base_dir):
    return SC.parse_post_dates(read_table(spark, base_dir, "post_lines"))
