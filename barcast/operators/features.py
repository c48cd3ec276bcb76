"""Series features over current bars: sentiment merge, lags, rolling statistics,
returns and technical indicators.

All windows are ``partitionBy("ticker").orderBy("date")`` with row frames, so
calendar gaps are ignored and tickers never mix. Every feature of the training
table is produced in one ``select`` so Spark plans a single sort per ticker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.bars import next_non_null, series_window

LAGS = 5
WINDOWS = (3, 7, 14)
FEATURE_COLS = (
    "sentiment",
    *[f"close_lag_{k}" for k in range(1, LAGS + 1)],
    *[f"close_roll_mean_{n}" for n in WINDOWS],
    *[f"close_roll_std_{n}" for n in WINDOWS],
)
COMPLETE_COLS = ("open", "high", "low", "close", "volume", "sentiment", *FEATURE_COLS[1:])


def neutral_sentiment(current: DataFrame) -> DataFrame:
    """Every bar with sentiment 0.0, for runs without posts."""
    return current.withColumn("sentiment", F.lit(0.0))


def merge_sentiment(current: DataFrame, daily: DataFrame) -> DataFrame:
    """Left-join each bar to its day's mean sentiment; 0.0 where there is none.

    ``daily`` has (ticker, day, sentiment). The bar count is preserved; posts on
    days without a bar are dropped by the join.
    """
    d = daily.select("ticker", F.col("day").alias("date"), F.col("sentiment").alias("_s"))
    return (
        current.join(d, ["ticker", "date"], "left")
        .withColumn("sentiment", F.coalesce(F.col("_s"), F.lit(0.0)))
        .drop("_s")
    )


def merge_sentiment_versions(bars: DataFrame, daily: DataFrame, none: float | None = 0.0, stamp: bool = False) -> DataFrame:
    """Current bars with their day's mean sentiment, from raw bar versions.

    Days without a scored post get ``none``; with ``stamp``, each bar's ``fetched_at`` stays.

    Equivalent to ``merge_sentiment(current_bars(bars), daily)``. The daily rows are
    unioned into the raw versions and one aggregate per (ticker, date), combining
    map-side, both picks the latest version and carries the day's sentiment: no
    join, and repeated versions of a hot ticker collapse before the shuffle.
    """
    from barcast.functions.columns import nan_to_null
    from barcast.operators.bars import PRICE_COLS, latest_values

    values = (*PRICE_COLS, "volume")
    v = bars.select("ticker", "date", *values, "fetched_at", F.lit(None).cast("double").alias("_s"))
    d = daily.select("ticker", F.col("day").alias("date"), F.col("sentiment").alias("_s"))
    per_day = v.unionByName(d, allowMissingColumns=True).groupBy("ticker", "date").agg(
        *latest_values(values, "fetched_at"), F.max("_s").alias("_s"), F.max("fetched_at").alias("fetched_at")
    )
    return per_day.where(F.col("fetched_at").isNotNull()).select(
        "ticker", "date", *[nan_to_null(F.col(c)).alias(c) for c in PRICE_COLS], "volume",
        F.coalesce(F.col("_s"), F.lit(none).cast("double")).alias("sentiment"), *(["fetched_at"] if stamp else []),
    )


def lag_columns(col: str = "close", lags=range(1, LAGS + 1), w=None) -> list[Column]:
    w = w or series_window()
    return [F.lag(col, k).over(w).alias(f"{col}_lag_{k}") for k in lags]


def rolling_mean_columns(col: str = "close", windows=WINDOWS, w=None) -> list[Column]:
    """Mean of the n rows ending here; NULL unless n rows exist and all are non-null."""
    w = w or series_window()
    out = []
    for n in windows:
        f = w.rowsBetween(1 - n, 0)
        out.append(F.when(F.count(col).over(f) == n, F.avg(col).over(f)).alias(f"{col}_roll_mean_{n}"))
    return out


def rolling_std_columns(col: str = "close", windows=WINDOWS, w=None) -> list[Column]:
    """Sample standard deviation over the same guarded frames."""
    w = w or series_window()
    out = []
    for n in windows:
        f = w.rowsBetween(1 - n, 0)
        out.append(F.when(F.count(col).over(f) == n, F.stddev_samp(col).over(f)).alias(f"{col}_roll_std_{n}"))
    return out


def lag_features(df: DataFrame, col: str = "close", lags: int = LAGS) -> DataFrame:
    return df.select("*", *lag_columns(col, range(1, lags + 1)))


def rolling_mean(df: DataFrame, col: str = "close", windows=WINDOWS) -> DataFrame:
    return df.select("*", *rolling_mean_columns(col, windows))


def rolling_std(df: DataFrame, col: str = "close", windows=WINDOWS) -> DataFrame:
    return df.select("*", *rolling_std_columns(col, windows))


def with_features(merged: DataFrame) -> DataFrame:
    """Merged bars plus all eleven close features, in one window pass."""
    return merged.select(
        "*", *lag_columns(), *rolling_mean_columns(), *rolling_std_columns()
    )


def is_complete(cols=COMPLETE_COLS) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_rows(featured: DataFrame) -> DataFrame:
    """Rows whose prices, volume, sentiment and features are all present.

    ``adj_close`` is not tested: whole tickers lack it.
    """
    return featured.where(is_complete())


def training_table(merged: DataFrame) -> DataFrame:
    """The forest's training rows: 12 features and the same row's close as label."""
    return complete_rows(with_features(merged)).select(
        "ticker", "date", *FEATURE_COLS, F.col("close").alias("label")
    )


def latest_features(training: DataFrame) -> DataFrame:
    """Each ticker's most recent complete feature row."""
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    return training.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def lagged_sentiment(merged: DataFrame, offsets=(1, 3)) -> DataFrame:
    """Sentiment of earlier trading rows."""
    return merged.select("ticker", "date", "sentiment", *lag_columns("sentiment", offsets))


def carried_close(w=None) -> Column:
    """The close of the latest row at or before this one with a non-null close."""
    w = w or series_window()
    return F.last("close", True).over(w.rowsBetween(Window.unboundedPreceding, 0))


def _relative_change(x: Column, prev: Column) -> Column:
    return F.when(prev.isNull() | x.isNull() | (prev == 0), F.lit(0.0)).otherwise(x / prev - 1)


def pct_change(current: DataFrame) -> DataFrame:
    """``x / x_prev - 1`` over carried closes; 0.0 on the first row, NULLs or a zero base."""
    w = series_window()
    x = current.select("ticker", "date", carried_close(w).alias("_x"))
    return x.select("ticker", "date", _relative_change(F.col("_x"), F.lag("_x", 1).over(w)).alias("pct_change"))


def sma_backfilled(current: DataFrame, n: int = 5) -> DataFrame:
    """n-row mean of close; missing values take the nearest later mean."""
    w = series_window()
    m = current.select("ticker", "date", *[c.alias("_m") for c in rolling_mean_columns("close", (n,), w)])
    return m.select("ticker", "date", next_non_null("_m").alias(f"sma_{n}"))


def guarded_change(current: DataFrame) -> DataFrame:
    """``(close - prev) / (|prev| + 1e-9)`` for every bar with a previous row."""
    w = series_window()
    prev = F.lag("close", 1).over(w)
    has_prev = F.row_number().over(w) > 1
    x = current.select("ticker", "date", "close", prev.alias("_p"), has_prev.alias("_h"))
    change = (F.col("close") - F.col("_p")) / (F.abs(F.col("_p")) + F.lit(1e-9))
    return x.where("_h").select("ticker", "date", change.alias("change"))


def return_volatility(current: DataFrame, n: int = 14) -> DataFrame:
    """Sample standard deviation of the last n daily returns (pct_change)."""
    r = pct_change(current)
    w = series_window()
    f = w.rowsBetween(1 - n, 0)
    vol = F.when(F.count("pct_change").over(f) == n, F.stddev_samp("pct_change").over(f))
    return r.select("ticker", "date", vol.alias("volatility"))


def rsi(current: DataFrame, n: int = 14) -> DataFrame:
    """Relative strength index over n rows, simple-average form."""
    w = series_window()
    d = current.select("ticker", "date", (F.col("close") - F.lag("close", 1).over(w)).alias("d"))
    f = w.rowsBetween(1 - n, 0)
    full = F.count("d").over(f) == n
    g = F.when(full, F.avg(F.greatest(F.col("d"), F.lit(0.0))).over(f))
    lo = F.when(full, F.avg(F.greatest(-F.col("d"), F.lit(0.0))).over(f))
    x = d.select("ticker", "date", g.alias("g"), lo.alias("l"))
    value = (
        F.when(F.col("g").isNull() | F.col("l").isNull(), F.lit(None).cast("double"))
        .when((F.col("l") == 0) & (F.col("g") > 0), F.lit(100.0))
        .when((F.col("l") == 0) & (F.col("g") == 0), F.lit(50.0))
        .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("g") / F.col("l")))
    )
    return x.select("ticker", "date", value.alias("rsi"))


def macd(current: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """EMA(fast) - EMA(slow) with an EMA(signal) line, over bars with a close.

    Exponential averages are recursions, which no window frame expresses exactly, so
    each ticker's closes, at most one a day, are folded in date order inside one array.
    """
    rows = current.where(F.col("close").isNotNull()).groupBy("ticker").agg(
        F.array_sort(F.collect_list(F.struct("date", "close"))).alias("_bars")
    )

    def mean(last: Column, value: Column, n: int) -> Column:
        return F.coalesce(last + (value - last) * (2.0 / (n + 1)), value)

    def step(state: Column, bar: Column) -> Column:
        f, s = mean(state["f"], bar["close"], fast), mean(state["s"], bar["close"], slow)
        out = F.struct(bar["date"].alias("date"), (f - s).alias("macd"), mean(state["signal"], f - s, signal).alias("signal"))
        return F.struct(f.alias("f"), s.alias("s"), out["signal"].alias("signal"), F.array_append(state["out"], out).alias("out"))

    none = F.lit(None).cast("double")
    start = F.struct(none.alias("f"), none.alias("s"), none.alias("signal"),
                     F.array().cast("array<struct<date:date,macd:double,signal:double>>").alias("out"))
    folded = rows.select("ticker", F.inline(F.aggregate("_bars", start, step, lambda state: state["out"])))
    return folded.withColumn("hist", F.col("macd") - F.col("signal"))


def sentiment_return_lags(merged: DataFrame, lags: int = 5) -> DataFrame:
    """Per ticker and lag 0 to ``lags``: the correlation of a day's sentiment with the return so many rows later.

    ``merged`` holds current bars with NULL sentiment on days without a scored post; those form no
    pair. NULL correlation when all sentiments or all returns of the pairs are equal; no row below two pairs.
    """
    w = series_window()
    carried = merged.select("ticker", "date", "sentiment", carried_close(w).alias("_x"))
    returns = carried.select("ticker", "date", "sentiment", _relative_change(F.col("_x"), F.lag("_x", 1).over(w)).alias("_r"))
    later = returns.select("ticker", "sentiment", F.array(*[F.lead("_r", k).over(w) for k in range(lags + 1)]).alias("_later"))
    pairs = (
        later.where("sentiment IS NOT NULL").select("ticker", "sentiment", F.posexplode("_later").alias("lag", "r"))
        .where("r IS NOT NULL")
    )
    varied = (F.min("sentiment") < F.max("sentiment")) & (F.min("r") < F.max("r"))
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("sentiment", "r")))
    return pairs.groupBy("ticker", "lag").agg(F.count("*").alias("n"), F.when(varied, within).alias("correlation")).where("n >= 2")
