"""Composed jobs over a folder of stored tables.

Every public function here takes ``(spark, base_dir)`` plus keyword parameters
with the library defaults, reads the tables it needs from ``base_dir`` and returns
a DataFrame. Jobs that write (exports, models, quarantines) put their files in a
fresh folder under the session's shared checkpoint folder, or in ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.columns import parse_instant, utc_midnight
from barcast.operators import bars as B
from barcast.operators import features as FT
from barcast.operators import forecast as FC
from barcast.operators import posts as P
from barcast.operators import refresh as RF
from barcast.operators import reports as R
from barcast.operators import sentiment as SN
from barcast.operators import sequences as SQ
from barcast.session import scratch_path, written
from barcast.sources.parts import read_parts, table_exists, write_parts
from barcast.sources.tables import read_table

# --- shared building blocks ---------------------------------------------------


def current(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.current_bars(read_table(spark, base_dir, "bars"))


def bars_and_posts(spark: SparkSession, base_dir: str, before: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Both tables, or what they held of the days before a date."""
    bars, posts = read_table(spark, base_dir, "bars"), read_table(spark, base_dir, "posts")
    if before is None:
        return bars, posts
    day = F.to_date(F.lit(before))
    return bars.where(F.col("date") < day), posts.where(F.col("ts") < utc_midnight(day))


def merged(spark: SparkSession, base_dir: str, before: str | None = None) -> DataFrame:
    """Current bars with daily mean sentiment (0.0 without posts), bars shuffled once."""
    bars, posts = bars_and_posts(spark, base_dir, before)
    return FT.merge_sentiment_versions(bars, P.daily_sentiment(posts))


def training(spark: SparkSession, base_dir: str, before: str | None = None) -> DataFrame:
    return FT.training_table(merged(spark, base_dir, before))


def seq_features(spark: SparkSession, base_dir: str, before: str | None = None) -> DataFrame:
    return SQ.sequence_features(merged(spark, base_dir, before))


def scaled_samples(
    spark: SparkSession, base_dir: str, seq_len: int = SQ.SEQ_LEN, before: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """(samples with split, wide scaler stats) for LSTM training."""
    feats = seq_features(spark, base_dir, before)
    stats = SQ.scaler_stats(feats)
    return SQ.chronological_split(SQ.sequences(feats, seq_len)), stats


# --- bars and series -----------------------------------------------------------


def lag_features(spark, base_dir):
    c = current(spark, base_dir).select("ticker", "date", "close")
    return FT.lag_features(c)


def rolling_mean(spark, base_dir):
    c = current(spark, base_dir).select("ticker", "date", "close")
    return FT.rolling_mean(c).drop("close")


def rolling_std(spark, base_dir):
    c = current(spark, base_dir).select("ticker", "date", "close")
    return FT.rolling_std(c).drop("close")


def complete_rows(spark, base_dir):
    rows = FT.complete_rows(FT.with_features(merged(spark, base_dir)))
    return rows.select("ticker", "date", *FT.FEATURE_COLS, "open", "high", "low", "close", "volume")


def training_table(spark, base_dir):
    return training(spark, base_dir)


def order_series(spark, base_dir):
    return B.order_series(current(spark, base_dir))


def last_date(spark, base_dir):
    return B.last_date(current(spark, base_dir))


def latest_features(spark, base_dir):
    return FT.latest_features(training(spark, base_dir))


def fill_gaps(spark, base_dir):
    return B.fill_gaps(current(spark, base_dir))


def return_volatility(spark, base_dir, n: int = 14):
    return FT.return_volatility(current(spark, base_dir), n)


def pct_change(spark, base_dir):
    return FT.pct_change(current(spark, base_dir))


def sma_backfilled(spark, base_dir):
    return FT.sma_backfilled(current(spark, base_dir))


def guarded_change(spark, base_dir):
    return FT.guarded_change(current(spark, base_dir))


def rsi(spark, base_dir):
    return FT.rsi(current(spark, base_dir))


def macd(spark, base_dir):
    return FT.macd(current(spark, base_dir))


def merge_bar_versions(spark, base_dir, out_dir: str | None = None):
    """The current version of every bar, written as a table and read back."""
    out = out_dir or scratch_path(spark, "merged-bars")
    merged = B.merge_bar_versions(read_table(spark, base_dir, "bars"))
    merged.write.mode("overwrite").parquet(out)
    return spark.read.schema(merged.schema).parquet(out)


def validate_bars(spark, base_dir, out_dir: str | None = None):
    """Broken price rules, one row each; flagged and clean bars are written apart."""
    write_validated_bars(spark, base_dir, out_dir)
    return B.validate_bars(current(spark, base_dir))


def write_validated_bars(spark, base_dir, out_dir: str | None = None) -> tuple[str, str]:
    """Write flagged bars to a quarantine table and the rest as the clean table."""
    out = out_dir or scratch_path(spark, "validated-bars")
    flagged, clean = B.split_valid_bars(current(spark, base_dir))
    flagged.write.mode("overwrite").parquet(f"{out}/quarantine")
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    return f"{out}/quarantine", f"{out}/clean"


# --- sentiment joins -----------------------------------------------------------


def merge_sentiment(spark, base_dir):
    return merged(spark, base_dir)


def neutral_sentiment(spark, base_dir):
    return FT.neutral_sentiment(current(spark, base_dir)).select("ticker", "date", "close", "sentiment")


def lagged_sentiment(spark, base_dir):
    return FT.lagged_sentiment(merged(spark, base_dir))


def sentiment_return_lags(spark, base_dir, lags: int = 5):
    """How strongly a day's sentiment goes with the returns of that day and the next trading rows."""
    bars, posts = bars_and_posts(spark, base_dir)
    return FT.sentiment_return_lags(FT.merge_sentiment_versions(bars, P.daily_sentiment(posts), none=None), lags)


def refresh_training_table_job(spark, base_dir, since: str = "2024-12-01", table_dir: str | None = None):
    """Bring the stored training table up to date with bars fetched from ``since`` on; returns what this changes.

    Without a table in ``table_dir``, the one that bars fetched before ``since`` give is stored
    first. Parts of the table that no change falls into are neither read nor written.
    """
    folder = table_dir or scratch_path(spark, "training-table")
    bars, posts = bars_and_posts(spark, base_dir)
    daily = P.daily_sentiment(posts)
    if not table_exists(spark, folder):
        known = bars.where(F.col("fetched_at") < parse_instant(F.lit(since)))
        write_parts(FT.training_table(FT.merge_sentiment_versions(known, daily)), folder)
    reached = written(RF.reached_rows(bars, daily, since), "reached-rows")
    stored = read_parts(spark, folder, RF.TRAINING_SCHEMA, reached)
    changes = written(RF.table_changes(stored, reached), "table-changes")
    if not changes.isEmpty():
        write_parts(written(RF.with_changes(read_parts(spark, folder, RF.TRAINING_SCHEMA, changes), changes), "refreshed-parts"), folder)
    return changes.select("ticker", "date", "change", "label")


def stored_training_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_parts(spark, table_dir, RF.TRAINING_SCHEMA).where(F.col("label").isNotNull())


def join_posts(spark, base_dir):
    """Each bar with the posts stamped exactly at its midnight UTC (one row per post)."""
    cur = current(spark, base_dir).select("ticker", "date", "close")
    posts = P.distinct_posts(read_table(spark, base_dir, "posts"))
    midnight = posts.where(F.unix_micros("ts") % 86_400_000_000 == 0).select(
        F.col("ticker").alias("_t"), F.col("ts").alias("_ts"), "post_id", F.col("sentiment").alias("_s")
    )
    j = cur.join(midnight, (cur["ticker"] == midnight["_t"]) & (utc_midnight(cur["date"]) == midnight["_ts"]), "left")
    return j.select("ticker", "date", "close", "post_id", F.coalesce("_s", F.lit(0.0)).alias("sentiment"))


# --- posts ---------------------------------------------------------------------


def daily_sentiment(spark, base_dir):
    return P.daily_sentiment(read_table(spark, base_dir, "posts"))


def resample_daily(spark, base_dir):
    return P.resample_daily(read_table(spark, base_dir, "posts"))


def recent_posts(spark, base_dir, as_of: str = "2024-12-31"):
    return P.recent_posts(read_table(spark, base_dir, "posts"), as_of)


def search_posts(spark, base_dir, term: str | None = None, since: str | None = None, until: str | None = None):
    """Posts mentioning ``term`` as a whole word; the default term is the first ticker by name."""
    if term is None:
        term = read_table(spark, base_dir, "tickers").agg(F.min("ticker")).first()[0]
    return P.search_posts(read_table(spark, base_dir, "posts"), term, since, until)


def cap_posts(spark, base_dir, max_results: int = 100):
    terms = read_table(spark, base_dir, "tickers").select(F.col("ticker").alias("term"))
    return P.cap_posts(read_table(spark, base_dir, "posts"), terms, max_results)


def clean_posts(spark, base_dir):
    return P.clean_posts(read_table(spark, base_dir, "posts"))


def compound_sentiment(spark, base_dir):
    return SN.score_distinct_posts(read_table(spark, base_dir, "posts"), read_table(spark, base_dir, "lexicon"), "compound")


def polarity_sentiment(spark, base_dir):
    return SN.score_distinct_posts(read_table(spark, base_dir, "posts"), read_table(spark, base_dir, "lexicon"), "polarity")


def score_posts(spark, base_dir, method: str = "compound"):
    return SN.score_posts(read_table(spark, base_dir, "posts"), read_table(spark, base_dir, "lexicon"), method)


# --- sequences -----------------------------------------------------------------


def sequence_features(spark, base_dir):
    return seq_features(spark, base_dir)


def fit_scaler(spark, base_dir):
    return SQ.fit_scaler(seq_features(spark, base_dir))


def apply_scaler(spark, base_dir):
    feats = seq_features(spark, base_dir)
    return SQ.apply_scaler(feats, SQ.scaler_stats(feats))


def sequences(spark, base_dir, seq_len: int = SQ.SEQ_LEN):
    return SQ.sequences(seq_features(spark, base_dir), seq_len)


def chronological_split(spark, base_dir):
    samples, _ = scaled_samples(spark, base_dir)
    return samples.select("ticker", "date", "split")


def expanding_folds(spark, base_dir):
    return SQ.expanding_folds(training(spark, base_dir))


def latest_sequence(spark, base_dir, seq_len: int = SQ.SEQ_LEN):
    return SQ.latest_sequence(seq_features(spark, base_dir), seq_len)


# --- forecasts and reports -----------------------------------------------------


def forecast_calendar(spark, base_dir, days: int = 30):
    return FC.forecast_calendar(last_date(spark, base_dir), days)


LINEAR_WEIGHTS = {
    "close_roll_mean_3": 0.5, "close_lag_1": 0.3, "close_roll_mean_14": 0.2,
    "close_roll_std_7": 0.05, "sentiment": 1.0,
}


def recursive_linear_forecast(spark, base_dir, days: int = 30):
    m = merged(spark, base_dir)
    state = FC.forecast_state(m, FT.training_table(m))
    return FC.recursive_forecast_expr(state, FC.linear_score(LINEAR_WEIGHTS), days)


def sentiment_api(spark, base_dir, ticker: str | None = None, start: str | None = None, end: str | None = None):
    return R.sentiment_api(read_table(spark, base_dir, "posts"), ticker, start, end)


def regression_metrics(spark, base_dir):
    return R.persistence_metrics(training(spark, base_dir))


def rank_forecasts_job(spark, base_dir):
    """Listed tickers by the price change that their newest saved forecast expects."""
    return R.ranked_forecasts(read_table(spark, base_dir, "tickers"), current(spark, base_dir), read_table(spark, base_dir, "forecasts"))


def refetch_plan_job(spark, base_dir, as_of: str = "2024-12-31"):
    """Date ranges to download again, where a ticker has no usable close on a trading day of its exchange."""
    return B.missing_ranges(read_table(spark, base_dir, "tickers"), fetch_history(spark, base_dir, as_of), as_of)


# --- history extraction --------------------------------------------------------


def fetch_history(spark, base_dir, as_of: str = "2024-12-31", tickers: list[str] | None = None) -> DataFrame:
    """Current bars of the last ten years before ``as_of`` (``add_months`` arithmetic)."""
    d = F.to_date(F.lit(as_of))
    bars = read_table(spark, base_dir, "bars")
    if tickers is not None:
        bars = bars.where(F.col("ticker").isin(list(tickers)))
    # Bounds on the raw date reach the scan; version choice only sees rows in range.
    bars = bars.where((F.col("date") >= F.add_months(d, -120)) & (F.col("date") < d))
    return B.current_bars(bars)
