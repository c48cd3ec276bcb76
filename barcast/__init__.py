"""barcast: price-series features, post sentiment and multi-day forecasts on Spark.

Every public function takes and returns DataFrames. Series operators partition by
``ticker`` and order by ``date``; nothing is collected to the driver except
bounded model parameters (feature statistics, a lexicon of checked size).

Sub-packages:

* ``sources``   -- reading the stored tables, uploaded CSV files, scraped JSON lines,
  CSV/JSON export and model storage.
* ``functions`` -- column expressions (NaN handling, UTC days, ISO parsing, text).
* ``operators`` -- DataFrame -> DataFrame building blocks (bars, posts, features,
  sequences, sentiment, forecasts, reports).
* ``plans``     -- composed jobs: forest and LSTM training and forecasting, exports.
* ``streaming`` -- Structured Streaming ingestion and upserts.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
