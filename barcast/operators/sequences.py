"""LSTM inputs: per-bar sequence features, per-ticker scaling, sliding windows,
time-ordered splits and the forecast state.

Everything stays partitioned by ticker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.bars import next_non_null, series_window
from barcast.operators.features import carried_close, rolling_mean_columns

SEQ_FEATURES = ("close", "pct_change", "sma_5", "sentiment")
SEQ_LEN = 20


def sequence_features(merged: DataFrame) -> DataFrame:
    """Close, daily change, back-filled 5-row mean and sentiment; remaining NULLs are 0.0."""
    w = series_window()
    x = carried_close(w)
    staged = merged.select(
        "ticker", "date", "close", "sentiment", x.alias("_x"),
        *[c.alias("_m") for c in rolling_mean_columns("close", (5,), w)],
    )
    prev = F.lag("_x", 1).over(w)
    pct = F.when(prev.isNull() | F.col("_x").isNull() | (prev == 0), F.lit(0.0)).otherwise(F.col("_x") / prev - 1)
    staged = staged.withColumn("_sma", next_non_null("_m"))
    sma = F.col("_sma")
    return staged.select(
        "ticker",
        "date",
        F.coalesce(F.col("close"), F.lit(0.0)).alias("close"),
        F.coalesce(pct, F.lit(0.0)).alias("pct_change"),
        F.coalesce(sma, F.lit(0.0)).alias("sma_5"),
        F.coalesce(F.col("sentiment"), F.lit(0.0)).alias("sentiment"),
    )


def scaler_stats(features: DataFrame, cols=SEQ_FEATURES) -> DataFrame:
    """Wide per-ticker statistics: ``{c}_mean`` and ``{c}_scale`` (population deviation, 0 -> 1)."""
    aggs = []
    for c in cols:
        aggs.append(F.avg(c).alias(f"{c}_mean"))
        sd = F.stddev_pop(c)
        aggs.append(F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias(f"{c}_scale"))
    return features.groupBy("ticker").agg(*aggs)


def fit_scaler(features: DataFrame, cols=SEQ_FEATURES) -> DataFrame:
    """Long form: one row per (ticker, feature) with mean and scale."""
    wide = scaler_stats(features, cols)
    entries = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}_mean").alias("mean"), F.col(f"{c}_scale").alias("scale"))
        for c in cols
    ])
    return wide.select("ticker", F.inline(entries))


def apply_scaler(features: DataFrame, stats: DataFrame, cols=SEQ_FEATURES) -> DataFrame:
    """Standardise each input row with its ticker's statistics (wide form)."""
    j = features.join(stats, "ticker")
    return j.select(
        "ticker", "date",
        *[((F.col(c) - F.col(f"{c}_mean")) / F.col(f"{c}_scale")).alias(c) for c in cols],
    )


def _row_array(cols=SEQ_FEATURES) -> Column:
    return F.array(*[F.col(c) for c in cols])


def sequences(features: DataFrame, seq_len: int = SEQ_LEN, cols=SEQ_FEATURES) -> DataFrame:
    """Samples: the ``seq_len`` standardised rows before t, labelled with the raw close at t.

    Statistics are windows over the ticker, so features are built and shuffled once.
    """
    whole = Window.partitionBy("ticker")

    def scaled(c: str) -> Column:
        sd = F.stddev_pop(c).over(whole)
        return (F.col(c) - F.avg(c).over(whole)) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)

    rows = features.select("ticker", "date", F.col("close").alias("label"), F.array(*[scaled(c) for c in cols]).alias("_r"))
    before = series_window().rowsBetween(-seq_len, -1)
    s = rows.select("ticker", "date", F.collect_list("_r").over(before).alias("seq"), "label")
    return s.where(F.size("seq") == seq_len)


def chronological_split(samples: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Adds ``split``: the first floor(0.8 n) samples of a ticker train, the rest validate."""
    w = series_window()
    n = F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    rn = F.row_number().over(w)
    return samples.withColumn(
        "split", F.when(rn <= F.floor(n * F.lit(train_fraction)), F.lit("train")).otherwise(F.lit("validation"))
    )


def expanding_folds(rows: DataFrame, k: int = 3) -> DataFrame:
    """(ticker, date, fold, split) for k expanding time-ordered folds per ticker.

    With m = n // (k + 1), fold i tests the m rows from position n - (k - i) m and
    trains on every earlier row.
    """
    w = series_window()
    pos = rows.select(
        "ticker", "date",
        (F.row_number().over(w) - 1).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy("ticker")).alias("_n"),
    )
    m = F.floor(F.col("_n") / (k + 1))
    with_m = pos.withColumn("_m", m).where(F.col("_m") > 0)
    folds = with_m.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    start = F.col("_n") - (F.lit(k) - F.col("fold")) * F.col("_m")
    split = (
        F.when(F.col("_pos") < start, F.lit("train"))
        .when(F.col("_pos") < start + F.col("_m"), F.lit("test"))
    )
    return folds.select("ticker", "date", F.col("fold").cast("int"), split.alias("split")).where(
        F.col("split").isNotNull()
    )


def latest_sequence(features: DataFrame, seq_len: int = SEQ_LEN) -> DataFrame:
    """Each ticker's last ``seq_len`` rows, oldest first, with the latest row's date."""
    desc = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    tail = features.withColumn("_rd", F.row_number().over(desc)).where(F.col("_rd") <= seq_len)
    frame = series_window().rowsBetween(-(seq_len - 1), 0)
    s = tail.select("ticker", "date", "_rd", F.collect_list(_row_array()).over(frame).alias("seq"))
    return s.where((F.col("_rd") == 1) & (F.size("seq") == seq_len)).select(
        "ticker", F.col("date").alias("last_date"), "seq"
    )


def next_state_row(seq: Column, p: Column) -> Column:
    """The input row appended after predicting close ``p`` from state ``seq``.

    [p, (p - c) / (|c| + 1e-9), mean of the last four closes and p, 0.0], c being the
    state's last close.
    """
    c = F.element_at(F.element_at(seq, -1), 1)
    n = F.size(seq)
    last4 = F.slice(seq, F.greatest(n - 3, F.lit(1)), 4)
    total = F.aggregate(last4, F.lit(0.0), lambda acc, r: acc + F.element_at(r, 1)) + p
    mean5 = total / (F.size(last4) + 1)
    change = (p - c) / (F.abs(c) + F.lit(1e-9))
    return F.array(p, change, mean5, F.lit(0.0))


def advance_sequence(seq: Column, p: Column) -> Column:
    """Drop the oldest row and append the row derived from prediction ``p``."""
    return F.concat(F.slice(seq, 2, F.size(seq) - 1), F.array(next_state_row(seq, p)))
