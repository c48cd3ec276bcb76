"""Forecasts for users who upload their own price and post files.

A user's forest learns from that user's files alone. Files are small and many, so each
forest is grown inside the task that holds its rows, all uploads at once; the grown trees are a
table, and the same walk over trees as data that serves the large forest makes the forecasts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.operators import features as FT
from barcast.operators import forecast as FC
from barcast.operators import sentiment as SN
from barcast.plans import forest as FO
from barcast.session import scratch_path, ship_package, written
from barcast.sources import export as EX
from barcast.sources import uploads as UP
from barcast.sources.tables import read_table

FOREST_TYPE = (
    "ticker string, nodes array<struct<left: long, right: long, feature: int, threshold: double, prediction: double>>, "
    "roots array<long>, low double, high double"
)


def split_points(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins - 1`` thresholds between the values of a feature, filled up with infinity."""
    distinct = np.unique(values)
    if len(distinct) > bins:
        distinct = np.unique(np.quantile(values, np.linspace(0, 1, bins), method="nearest"))
    cuts = (distinct[1:] + distinct[:-1]) / 2
    return np.append(cuts, np.full(bins - 1 - len(cuts), np.inf))


def grown_tree(places: np.ndarray, cuts: np.ndarray, label: np.ndarray, weight: np.ndarray, depth: int) -> list[tuple]:
    """A regression tree as ``(left, right, feature, threshold, prediction)`` nodes, root first; leaves have no feature.

    ``places`` tells between which ``cuts`` of a feature each row lies. All nodes of a level are
    split at once, each where the squared error falls most.
    """
    features, width = cuts.shape[0], cuts.shape[1] + 1
    nodes = [(-1, -1, None, 0.0, float(np.average(label, weights=weight)))]
    node, first, count = np.zeros(len(label), np.int64), 0, 1
    for _ in range(depth):
        rows = np.flatnonzero(node >= first)
        cells = (((node[rows, None] - first) * features + np.arange(features)) * width + places[rows]).ravel()

        def below(amount: np.ndarray) -> np.ndarray:
            sums = np.bincount(cells, np.repeat(amount[rows], features), count * features * width)
            return sums.reshape(count, features, width).cumsum(axis=2)

        n, total = below(weight), below(weight * label)
        left, right = n[..., :-1], n[..., -1:] - n[..., :-1]
        means = total[..., :-1] / np.maximum(left, 1), (total[..., -1:] - total[..., :-1]) / np.maximum(right, 1)
        gain = np.where((left > 0) & (right > 0), left * right * (means[0] - means[1]) ** 2, 0).reshape(count, -1)
        best = gain.argmax(axis=1)
        chosen = np.flatnonzero(gain[np.arange(count), best] > 1e-18)
        if not len(chosen):
            break
        feature, cut = np.divmod(best, width - 1)
        start, children = len(nodes), np.full(count, -1)
        children[chosen] = start + 2 * np.arange(len(chosen))
        for i in chosen.tolist():
            f, c, at = feature[i], cut[i], int(children[i])
            nodes[first + i] = (at, at + 1, int(f), float(cuts[f, c]), nodes[first + i][4])
            nodes += [(-1, -1, None, 0.0, float(mean[i, f, c])) for mean in means]
        own = node[rows] - first
        goes_right = places[rows, feature[own]] > cut[own]
        node[rows] = np.where(children[own] >= 0, children[own] + goes_right, node[rows])
        node[rows[children[own] < 0]] = -1
        first, count = start, 2 * len(chosen)
    return nodes


def _grower(settings: FO.ForestSettings):
    def grow(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        values = np.column_stack([rows.column(c).to_numpy() for c in FT.FEATURE_COLS]).astype(float)
        label = rows.column("label").to_numpy().astype(float)
        cuts = np.array([split_points(column, settings.max_bins) for column in values.T])
        places = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, values.T)])
        rng, nodes, roots = np.random.default_rng(settings.seed), [], []
        for _ in range(settings.num_trees):
            weight = np.bincount(rng.integers(0, len(label), len(label)), minlength=len(label)).astype(float)
            at = len(nodes)
            roots.append(at)
            for left, right, *rest in grown_tree(places, cuts, label, weight, settings.max_depth):
                nodes.append((left + at, right + at, *rest))
        names = ("left", "right", "feature", "threshold", "prediction")
        types = (pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.float64())
        trees = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*nodes), types)], names)
        return pa.table({
            "ticker": pa.array([key[0].as_py()]), "nodes": pa.ListArray.from_arrays(pa.array([0, len(nodes)], pa.int32()), trees),
            "roots": pa.array([roots], pa.list_(pa.int64())), "low": [label.min()], "high": [label.max()],
        })

    return grow


def grown_forests(training: DataFrame, settings: FO.ForestSettings = FO.ForestSettings()) -> DataFrame:
    """One forest per ticker of ``training``, grown from that ticker's rows alone, with its least and greatest label."""
    ship_package(training.sparkSession)
    return training.groupBy("ticker").applyInArrow(_grower(settings), FOREST_TYPE)


def forecast_with_own_forest(state: DataFrame, forests: DataFrame, days: int = FC.HORIZON,
                             settings: FO.ForestSettings = FO.ForestSettings()) -> DataFrame:
    """``days`` recursive forecasts for every ticker that has a forest."""
    ready = state.join(forests.select(
        "ticker", F.col("nodes").alias("_nodes"), F.col("roots").alias("_roots"), F.col("low").alias("_low"), F.col("high").alias("_high")
    ), "ticker")

    def score(get):
        mean = FO.forest_prediction([get(c) for c in FT.FEATURE_COLS], settings.max_depth)
        return F.greatest("_low", F.least("_high", mean))  # the mean of equal numbers may be off by a last digit

    return FC.recursive_forecast_expr(ready, score, days)


def uploaded_bars(csv_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bars, rejected lines) of the uploaded price files that name a ticker; of a date's lines the last one counts.

    ``header`` holds the names of the columns that the bar's file has.
    """
    valid, quarantine = UP.ingest_price_files(csv_files)
    line = F.struct("open", "high", "low", "close", "adj_close", "volume")
    bars = valid.where(F.col("ticker").isNotNull()).groupBy("file_name", "ticker", "date").agg(F.max_by(line, "line_no").alias("_line"))
    return bars.join(UP.price_headers(csv_files), "file_name").select("ticker", "date", "_line.*", "header"), quarantine


def uploaded_sentiment(csv_files: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean score per ticker and day of each user's raw post file, or else of the processed one."""
    owner = UP.ticker_from_file(F.col("file_name"), r"_tweets(_processed)?\.csv", "data/shared_tweets_processed.csv")
    posts = csv_files.where(F.col("kind") == "posts")
    chosen = posts.where(owner.isNotNull()).groupBy(owner.alias("_owner")).agg(F.min("file_name").alias("file_name"))  # "." sorts before "_"
    scored = SN.with_scores(UP.all_post_records(posts.join(chosen, "file_name", "left_semi")), lexicon)
    day = F.to_date(F.date_format("ts", "yyyy-MM-dd"))
    return scored.where(F.col("ts").isNotNull()).groupBy("ticker", day.alias("day")).agg(F.avg("sentiment").alias("sentiment"))


def forecast_uploads_job(spark, base_dir, days: int = FC.HORIZON, settings: FO.ForestSettings = FO.ForestSettings(),
                         out_dir: str | None = None) -> DataFrame:
    """One row per uploaded price file that names a ticker: what it holds, and the forecasts made from it alone.

    Prices that a file has no column for need not be present in its training rows. Rejected lines, one forest
    per upload, the forecasts as CSV files and the uploads without a forecast are written to ``out_dir``.
    """
    out = out_dir or scratch_path(spark, "upload-forecasts")
    files = read_table(spark, base_dir, "csv_files")
    bars, quarantine = uploaded_bars(files)
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    merged = written(FT.merge_sentiment(bars, uploaded_sentiment(files, read_table(spark, base_dir, "lexicon"))), "uploaded-bars")
    complete = FT.is_complete(c for c in FT.COMPLETE_COLS if c not in UP.PRICE_HEADER.values() or c == "close")
    for c in ("open", "high", "low", "volume"):
        complete = complete & (F.col(c).isNotNull() | ~F.array_contains("header", c))
    training = written(
        FT.with_features(merged).where(complete).select("ticker", "date", *FT.FEATURE_COLS, F.col("close").alias("label")), "uploaded-training")
    grown_forests(training, settings).write.mode("overwrite").partitionBy("ticker").parquet(f"{out}/models")
    forests = spark.read.schema(FOREST_TYPE).parquet(f"{out}/models")
    forecasts = written(forecast_with_own_forest(FC.forecast_state(merged, training), forests, days, settings), "uploaded-forecasts")
    EX.write_per_key_csv(forecasts, out, "predictions_{}.csv", EX.FORECAST_CSV_COLUMNS)

    owner = UP.ticker_from_file(F.col("file_name"), r"_history\.csv", "data/shared_history.csv")
    record = F.struct(F.col("date").alias("Date"), F.col("predicted_close").alias("PredictedClose"))
    counts = merged.groupBy("ticker").agg(F.count("*").alias("n_bars"), F.max("date").alias("last_date"))
    report = (
        files.where((F.col("kind") == "prices") & owner.isNotNull()).select(owner.alias("ticker"))
        .join(counts, "ticker", "left")
        .join(training.groupBy("ticker").agg(F.count("*").alias("n_train")), "ticker", "left")
        .join(forecasts.groupBy("ticker").agg(F.array_sort(F.collect_list(record)).alias("forecasts")), "ticker", "left")
        .select("ticker", F.coalesce("n_bars", F.lit(0)).alias("n_bars"), F.coalesce("n_train", F.lit(0)).alias("n_train"), "last_date",
                F.coalesce("forecasts", F.array()).alias("forecasts"))
    )
    report = written(report, "upload-report")
    report.where(F.size("forecasts") == 0).select("ticker", "n_bars", "n_train").write.mode("overwrite").parquet(f"{out}/without_forecast")
    return report
