"""Daily bars: choosing the current version, validation and gap filling.

The raw ``bars`` table holds every fetched version of a ``(ticker, date)`` bar.
All series operators work on *current bars*: one row per ``(ticker, date)``, the
version with the greatest ``fetched_at``, with NaN prices turned into NULL.

Partitioning: versions are first reduced per ``(ticker, date)`` by an aggregate
that combines map-side, so repeated fetches of a hot ticker collapse before any
shuffle and its days spread over many reducers. Only one row per ticker-day then
moves to the ``ticker`` partitioning that series windows need; a ticker has at
most one current bar per calendar day, so no window partition grows with the
number of versions or tickers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.columns import nan_to_null

PRICE_COLS = ("open", "high", "low", "close", "adj_close")
BAR_COLS = ("ticker", "date", *PRICE_COLS, "volume")
VERSION_COLS = (*BAR_COLS, "fetched_at")


def series_window(keys=("ticker",), order: str = "date"):
    """Rows of one ticker in date order; frames count rows, never calendar days."""
    return Window.partitionBy(*keys).orderBy(order)


def next_non_null(c: str, keys=("ticker",), order: str = "date") -> Column:
    """The value of ``c`` at this row or the nearest later row where it is non-null.

    Written as a running ``last`` over the reversed order: a growing frame is
    evaluated incrementally, while a frame reaching to the end of the partition
    would be re-scanned for every row.
    """
    rev = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(c, True).over(rev)


def latest_values(cols, stamp: str) -> list[Column]:
    """Aggregates that take each column from the row with the greatest ``stamp``.

    One aggregate per column, all choosing the same row: numbers can be updated in place in a
    hash table, where a struct of them would make Spark sort all rows before and after the shuffle.
    """
    return [F.max_by(c, stamp).alias(c) for c in cols]


def latest_versions(bars: DataFrame) -> DataFrame:
    """One row per ``(ticker, date)``: the version with the greatest ``fetched_at``.

    Values are kept as fetched (NaN included). Versions sharing ``(ticker, date,
    fetched_at)`` are identical copies, so the choice among them is immaterial.
    """
    return bars.groupBy("ticker", "date").agg(*latest_values(VERSION_COLS[2:], "fetched_at"))


def current_bars(bars: DataFrame) -> DataFrame:
    """Current bars: latest version per ``(ticker, date)``, NaN prices as NULL."""
    latest = latest_versions(bars)
    return latest.select(
        "ticker", "date", *[nan_to_null(c).alias(c) for c in PRICE_COLS], "volume"
    )


def merge_bar_versions(versions: DataFrame) -> DataFrame:
    """Upsert semantics over any set of versions: latest ``fetched_at`` wins.

    The result depends only on the set of versions, so applying the same rows
    again, in any order or batch split, gives the same table.
    """
    return latest_versions(versions)


def last_date(current: DataFrame) -> DataFrame:
    """Each ticker's forecast origin: its greatest bar date, incomplete bars included."""
    return current.groupBy("ticker").agg(F.max("date").alias("last_date"))


def order_series(current: DataFrame) -> DataFrame:
    """Number each ticker's bars by date from zero."""
    w = series_window()
    return current.select("ticker", "date", (F.row_number().over(w) - 1).cast("int").alias("row_idx"))


# Validation rules: name and the condition that breaks it. NULL fields break no
# rule except null_close.
def bar_rules() -> tuple[tuple[str, Column], ...]:
    return (
        ("null_close", F.col("close").isNull()),
        ("nonpositive_close", F.col("close") <= 0),
        ("high_below_low", F.col("high") < F.col("low")),
        ("negative_volume", F.col("volume") < 0),
        ("weekend_date", F.dayofweek("date").isin(1, 7)),
    )


def _broken_rules() -> Column:
    rules = F.array(*[F.when(cond, F.lit(name)) for name, cond in bar_rules()])
    return F.filter(rules, lambda r: r.isNotNull())


def validate_bars(current: DataFrame) -> DataFrame:
    """One row per current bar and rule it breaks."""
    return current.select("ticker", "date", F.explode(_broken_rules()).alias("rule"))


def split_valid_bars(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(flagged, clean): bars breaking any rule with their rule list, and the rest."""
    tagged = current.withColumn("rules", _broken_rules())
    flagged = tagged.where(F.size("rules") > 0)
    clean = tagged.where(F.size("rules") == 0).drop("rules")
    return flagged, clean


def fill_gaps(current: DataFrame, cols=(*PRICE_COLS, "volume")) -> DataFrame:
    """Forward-fill each column from the last known value, then back-fill leading gaps."""
    w = series_window()
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = [F.coalesce(F.last(c, True).over(before), next_non_null(c)).alias(c) for c in cols]
    return current.select("ticker", "date", *filled)


def missing_ranges(tickers: DataFrame, current: DataFrame, as_of: str, months: int = 120) -> DataFrame:
    """``(ticker, start_date, end_date, n_days)``: runs of trading days without a usable close.

    An exchange trades on the weekdays on which one of its tickers has a close. Its days in
    the ``months`` before ``as_of`` are one short array per exchange, so tickers without any
    bar cost no more than others. ``end_date`` is exclusive.
    """
    end = F.to_date(F.lit(as_of))
    closes = current.where(
        F.col("close").isNotNull() & (F.col("date") >= F.add_months(end, -months)) & (F.col("date") < end)
    ).select("ticker", "date")
    open_days = (
        closes.where(F.weekday("date") < 5).join(tickers.select("ticker", "exchange"), "ticker")
        .select("exchange", "date").distinct()
        .groupBy("exchange").agg(F.array_sort(F.collect_list("date")).alias("days"))
    )
    due = (
        tickers.join(open_days, "exchange")
        .select("ticker", "listed_on", "delisted_on", F.posexplode("days").alias("day", "date"))
        .where((F.col("date") >= F.col("listed_on")) & (F.col("delisted_on").isNull() | (F.col("date") < F.col("delisted_on"))))
    )
    missing = due.join(closes, ["ticker", "date"], "left_anti")
    first = F.col("day") - F.row_number().over(series_window())  # equal for neighbouring trading days
    return missing.select("ticker", "date", first.alias("_range")).groupBy("ticker", "_range").agg(
        F.min("date").alias("start_date"), F.date_add(F.max("date"), 1).alias("end_date"), F.count("*").alias("n_days")
    ).drop("_range")
