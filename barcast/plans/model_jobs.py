"""Training, scoring and forecasting jobs for the forest and the per-ticker LSTM.

Fitted models are saved under the shared checkpoint folder and reused by later
jobs in the same application while tables and settings stay the same, so scoring,
forecasting and reports load a saved model instead of refitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import features as FT
from barcast.operators import forecast as FC
from barcast.operators import posts as P
from barcast.operators import refresh as RF
from barcast.operators import reports as R
from barcast.operators import sentiment as SN
from barcast.operators import sequences as SQ
from barcast.plans import file_jobs as FJ
from barcast.plans import forest as FO
from barcast.plans import jobs as J
from barcast.plans import lstm as LS
from barcast.session import scratch_path, written
from barcast.sources import export as EX
from barcast.sources import scraped as SC
from barcast.sources.tables import read_table

_SAVED: dict[tuple, str] = {}


def _path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = EX._fs(spark, path)
    return bool(fs.exists(p))


def _cached(spark: SparkSession, key: tuple) -> str | None:
    path = _SAVED.get((spark.sparkContext.applicationId, *key))
    return path if path and _path_exists(spark, path) else None


def _remember(spark: SparkSession, key: tuple, path: str) -> None:
    _SAVED[(spark.sparkContext.applicationId, *key)] = path


def _version(spark: SparkSession, base_dir: str) -> tuple:
    """Tells one state of the tables that models learn from from another, by their files' names, times and sizes."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size")
    return tuple(
        read_table(spark, base_dir, name).agg(F.count("*"), F.bit_xor(file), F.sum(file % 1_000_003)).first()
        for name in ("bars", "posts")
    )


# --- forest ----------------------------------------------------------------------


def saved_forest(spark: SparkSession, base_dir: str, settings: FO.ForestSettings = FO.ForestSettings(), before: str | None = None) -> str:
    """Folder of the forest fitted on the training table (or on what it was before a date), with the
    training rows themselves; fits and saves it once."""
    key = ("forest", base_dir, _version(spark, base_dir), settings, before)
    path = _cached(spark, key)
    if path:
        return path
    path = scratch_path(spark, "forest-model")
    J.training(spark, base_dir, before).write.parquet(f"{path}/training")
    training = _training_rows(spark, path)
    FO.save_model(FO.fit_forest(training, settings), f"{path}/model")
    training.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{path}/rows_per_ticker")
    _remember(spark, key, path)
    return path


def _training_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RF.TRAINING_SCHEMA).parquet(f"{path}/training")


def train_forest_job(spark, base_dir, settings: FO.ForestSettings = FO.ForestSettings()):
    """In-sample predictions of the saved forest for every training row."""
    path = saved_forest(spark, base_dir, settings)
    return FO.predict(FO.load_model(f"{path}/model"), _training_rows(spark, path))


def forest_model_roundtrip(spark, base_dir, settings: FO.ForestSettings = FO.ForestSettings()):
    """Predictions before saving and after reloading the forest in a new session."""
    out = scratch_path(spark, "forest-roundtrip")
    J.training(spark, base_dir).write.parquet(f"{out}/training")
    training = _training_rows(spark, out)
    model = FO.fit_forest(training, settings)
    FO.predict(model, training).write.parquet(f"{out}/before")
    FO.save_model(model, f"{out}/model")
    fresh = spark.newSession()
    reloaded = FO.load_model(f"{out}/model")
    after = FO.predict(reloaded, _training_rows(fresh, out)).select(
        "ticker", "date", F.col("prediction").alias("prediction_after")
    )
    before = fresh.read.parquet(f"{out}/before").select("ticker", "date", F.col("prediction").alias("prediction_before"))
    return before.join(after, ["ticker", "date"]).select("ticker", "date", "prediction_before", "prediction_after")


def score_forest(spark, base_dir, settings: FO.ForestSettings = FO.ForestSettings()):
    path = saved_forest(spark, base_dir, settings)
    latest = FT.latest_features(_training_rows(spark, path))
    return FO.predict(FO.load_model(f"{path}/model"), latest, keep=("ticker", "date"))


def forest_forecast(spark, base_dir, days: int, settings: FO.ForestSettings, before: str | None = None) -> DataFrame:
    """Recursive forecasts of the saved forest, from the bars before a date or from all."""
    path = saved_forest(spark, base_dir, settings, before)
    state = FC.forecast_state(J.merged(spark, base_dir, before), _training_rows(spark, path))
    return FO.recursive_forest_forecast(FO.load_model(f"{path}/model"), state, days)


def saved_forest_forecast(spark, base_dir, days: int = 30, settings: FO.ForestSettings = FO.ForestSettings()) -> str:
    """Folder of the forest's forecasts and their CSV files; made once while the tables stay the same."""
    key = ("forest-forecast", base_dir, _version(spark, base_dir), settings, days)
    path = _cached(spark, key)
    if not path:
        path = scratch_path(spark, "forest-forecast")
        _save_forecasts(forest_forecast(spark, base_dir, days, settings), path)
        _remember(spark, key, path)
    return path


def _save_forecasts(forecasts: DataFrame, out: str) -> DataFrame:
    spark = forecasts.sparkSession
    forecasts.write.mode("overwrite").parquet(f"{out}/forecasts")
    result = spark.read.schema(forecasts.schema).parquet(f"{out}/forecasts")
    EX.write_per_key_csv(result, out, "predictions_{}.csv", EX.FORECAST_CSV_COLUMNS)
    return result


def forecast_forest_job(spark, base_dir, days: int = 30, out_dir: str | None = None,
                        settings: FO.ForestSettings = FO.ForestSettings()):
    """30-day recursive forecast per ticker with the saved forest, as a table and one CSV file per ticker."""
    if out_dir:
        return _save_forecasts(forest_forecast(spark, base_dir, days, settings), out_dir)
    return spark.read.parquet(f"{saved_forest_forecast(spark, base_dir, days, settings)}/forecasts")


def forecast_report_job(spark, base_dir, start: str | None = None, end: str | None = None, out_dir: str | None = None,
                        days: int = 30, settings: FO.ForestSettings = FO.ForestSettings()):
    """The answer to a forecast request for every ticker, from the stored forecast files.

    Responses are written as one JSON file per ticker; those from the files that the forest
    forecast saved are written beside them.
    """
    out = out_dir or scratch_path(spark, "forecast-report")
    tickers = read_table(spark, base_dir, "tickers")
    report = R.forecast_report(tickers, read_table(spark, base_dir, "forecasts"), start, end)
    FJ.write_responses(report, f"{out}/responses")
    saved = FJ.saved_files(spark, saved_forest_forecast(spark, base_dir, days, settings))
    FJ.write_responses(R.forecast_report(tickers, saved, start, end), f"{out}/forest-responses")
    return report


def backtest_forecasts_job(spark, base_dir, cutoff: str = "2024-12-01", days: int = 30, out_dir: str | None = None,
                           forest: FO.ForestSettings = FO.ForestSettings(), lstm: LS.LstmSettings = LS.LstmSettings()):
    """Errors of the forecasts that each method would have made at a past date, and each ticker's best method.

    Models learn from and forecast on the tables as they were known for the days before
    ``cutoff``. The compared pairs and the tickers that a method skips are written.
    """
    out = out_dir or scratch_path(spark, "backtest")
    known = J.current(spark, base_dir).where(F.col("date") < F.to_date(F.lit(cutoff)))
    methods = {
        "forest": forest_forecast(spark, base_dir, days, forest, cutoff),
        "last_close": FC.flat_forecast(known, days),
        "lstm": lstm_forecast(spark, base_dir, days, lstm, cutoff),
    }
    for name, rows in methods.items():
        rows.select("ticker", "date", "predicted_close").write.mode("overwrite").parquet(f"{out}/forecasts/method={name}")
    forecasts = spark.read.schema("ticker string, date date, predicted_close double, method string").parquet(f"{out}/forecasts")
    every = known.select("ticker").distinct().select("ticker", F.explode(F.lit(sorted(methods))).alias("method"))
    every.join(forecasts, ["ticker", "method"], "left_anti").write.mode("overwrite").parquet(f"{out}/skipped")
    pairs = R.compared_forecasts(forecasts, J.current(spark, base_dir))
    pairs.write.mode("overwrite").parquet(f"{out}/pairs")
    return R.method_errors(spark.read.schema(pairs.schema).parquet(f"{out}/pairs"))


def walk_forward_forest(spark, base_dir, settings: FO.ForestSettings = FO.ForestSettings()):
    training = written(J.training(spark, base_dir), "training-rows")
    return FO.walk_forward(training, SQ.expanding_folds(training), settings)


def cutoff_holdout(spark, base_dir, cutoff: str = "2024-01-01", settings: FO.ForestSettings = FO.ForestSettings()):
    return FO.cutoff_holdout(written(J.training(spark, base_dir), "training-rows"), cutoff, settings)


def choose_regressor_job(spark, base_dir, settings: FO.ForestSettings = FO.ForestSettings(), max_iter: int = 50, out_dir: str | None = None):
    """Compare forest and boosted trees, with all or the strongest features, on time-ordered folds.

    The errors per fold are written; the best candidate is fitted anew on all rows and saved
    with its features.
    """
    out = out_dir or scratch_path(spark, "regressor-choice")
    training = written(J.training(spark, base_dir), "training-rows")
    errors = FO.fold_errors(training, SQ.expanding_folds(training), settings, max_iter)
    errors.write.mode("overwrite").parquet(f"{out}/fold-errors")
    result = written(FO.compared_regressors(spark.read.parquet(f"{out}/fold-errors")), "regressors")
    best = result.where("chosen").first()
    if best:
        cols = tuple(r["feature"] for r in FO.select_features(training, best["k"]).where("selected").collect())
        FO.save_model(FO.fit_regressor(best["regressor"], training, cols, settings, max_iter), f"{out}/model")
    return result


def fit_boosted_trees(spark, base_dir, max_iter: int = 50, max_depth: int = 5):
    training = J.training(spark, base_dir)
    model = FO.fit_boosted_trees(training, max_iter=max_iter, max_depth=max_depth)
    path = scratch_path(spark, "boosted-trees")
    FO.save_model(model, f"{path}/model")
    return FO.predict(model, training)


def select_features(spark, base_dir, k: int = 6):
    return FO.select_features(J.training(spark, base_dir), k)


# --- LSTM ------------------------------------------------------------------------


def saved_lstm(spark: SparkSession, base_dir: str, settings: LS.LstmSettings = LS.LstmSettings(), before: str | None = None) -> str:
    """Path of the per-ticker model table, learned from all bars or those before a date; trains and saves it once."""
    key = ("lstm", base_dir, _version(spark, base_dir), settings, before)
    path = _cached(spark, key)
    if path:
        return path
    samples, stats = J.scaled_samples(spark, base_dir, settings.seq_len, before)
    models = LS.train_lstm(samples, stats, settings)
    path = scratch_path(spark, "lstm-models")
    LS.save_models(models, path)
    _remember(spark, key, path)
    return path


def lstm_models(spark, base_dir, settings: LS.LstmSettings = LS.LstmSettings()) -> DataFrame:
    return LS.load_models(spark, saved_lstm(spark, base_dir, settings))


def train_lstm_job(spark, base_dir, settings: LS.LstmSettings = LS.LstmSettings()):
    return lstm_models(spark, base_dir, settings).select(
        "ticker", "feature_cols", "seq_len", "n_train", "n_val", "best_epoch", "best_val_loss"
    )


def lstm_loss_history(spark, base_dir, settings: LS.LstmSettings = LS.LstmSettings()):
    """Per ticker and epoch: training and validation loss."""
    return lstm_models(spark, base_dir, settings).select("ticker", F.inline("history"))


def best_epoch(spark, base_dir, settings: LS.LstmSettings = LS.LstmSettings()):
    return LS.best_epochs(lstm_models(spark, base_dir, settings))


def lstm_validation_report(spark, base_dir, settings: LS.LstmSettings = LS.LstmSettings()):
    samples, _ = J.scaled_samples(spark, base_dir, settings.seq_len)
    preds = LS.predict_samples(lstm_models(spark, base_dir, settings), samples)
    return R.error_metrics(preds, keys=("ticker", "split"))


def lstm_model_roundtrip(spark, base_dir, settings: LS.LstmSettings = LS.LstmSettings()):
    """Write each model row, read it back in a new session and re-predict validation samples."""
    models = lstm_models(spark, base_dir, settings)
    out = scratch_path(spark, "lstm-roundtrip")
    LS.save_models(models, out)
    fresh = spark.newSession()
    reloaded = LS.load_models(fresh, out)
    samples, _ = J.scaled_samples(fresh, base_dir, settings.seq_len)
    preds = LS.predict_samples(reloaded, samples.where(F.col("split") == "validation"))
    after = preds.groupBy("ticker").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("date", "prediction"))), lambda s: s.getField("prediction")).alias("_after")
    )
    from barcast.plans.lstm_net import n_params

    return reloaded.join(after, "ticker", "left").select(
        "ticker", "feature_cols", "seq_len",
        F.size("weights").cast("int").alias("n_weights"),
        (F.coalesce(F.col("_after") == F.col("val_predictions"), F.lit(False))
         & (F.size("weights") == F.lit(n_params(len(SQ.SEQ_FEATURES))))).alias("same_predictions"),
    )


def score_lstm(spark, base_dir, settings: LS.LstmSettings = LS.LstmSettings()):
    latest = SQ.latest_sequence(J.seq_features(spark, base_dir), settings.seq_len)
    return LS.score_lstm(lstm_models(spark, base_dir, settings), latest)


def lstm_forecast(spark, base_dir, days: int, settings: LS.LstmSettings, before: str | None = None) -> DataFrame:
    """Recursive forecasts of the saved models, from the bars before a date or from all."""
    models = LS.load_models(spark, saved_lstm(spark, base_dir, settings, before))
    latest = SQ.latest_sequence(J.seq_features(spark, base_dir, before), settings.seq_len)
    return LS.forecast_lstm(models, latest, days)


def forecast_lstm_job(spark, base_dir, days: int = 30, out_dir: str | None = None,
                      settings: LS.LstmSettings = LS.LstmSettings()):
    return _save_forecasts(lstm_forecast(spark, base_dir, days, settings), out_dir or scratch_path(spark, "lstm-forecast"))


# --- end-to-end run --------------------------------------------------------------

RUN_SETTINGS = LS.LstmSettings(seq_len=20, epochs=50, batch=32)


def ticker_forecast_run(spark, base_dir, as_of: str = "2024-12-31", days: int = 30,
                        settings: LS.LstmSettings = RUN_SETTINGS, out_dir: str | None = None,
                        min_bars: int = 22):
    """History, scraped posts, scoring, per-ticker LSTM training and a forecast written out.

    Tickers with fewer than ``min_bars`` history bars, or none, are skipped and listed in
    ``{out}/skipped``. Any failing stage raises and fails the run.
    """
    out = out_dir or scratch_path(spark, "ticker-run")
    history = J.fetch_history(spark, base_dir, as_of)
    listed = read_table(spark, base_dir, "bars").select("ticker").distinct()
    counts = listed.join(history.groupBy("ticker").count(), "ticker", "left").select(
        "ticker", F.coalesce("count", F.lit(0)).alias("bars")
    )
    counts.where(F.col("bars") < min_bars).write.mode("overwrite").parquet(f"{out}/skipped")
    keep = counts.where(F.col("bars") >= min_bars).select("ticker")
    history = history.join(keep, "ticker", "left_semi")
    posts = SC.first_arrivals(SC.parse_scraped_lines(read_table(spark, base_dir, "post_lines")))
    scored = SN.with_scores(posts.where(F.col("ts").isNotNull()), read_table(spark, base_dir, "lexicon"))
    daily = P.daily_sentiment(scored.select("post_id", "ticker", "ts", "content", "sentiment"))
    merged = FT.merge_sentiment(history.drop("fetched_at"), daily)
    feats = SQ.sequence_features(merged)
    stats = SQ.scaler_stats(feats)
    samples = SQ.chronological_split(SQ.sequences(feats, settings.seq_len))
    models = LS.train_lstm(samples, stats, settings)
    LS.save_models(models, f"{out}/models")
    models = LS.load_models(spark, f"{out}/models", models.schema)
    latest = SQ.latest_sequence(feats, settings.seq_len)
    return _save_forecasts(LS.forecast_lstm(models, latest, days), out)
