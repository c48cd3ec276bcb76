"""Composed jobs: feature and report queries, file jobs, forest and LSTM
training and forecasting, and streaming runs over the stored tables."""
