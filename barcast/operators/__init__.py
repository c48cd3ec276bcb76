"""DataFrame -> DataFrame building blocks: bars, posts, features, sequences,
sentiment scoring, forecasts and reports."""
