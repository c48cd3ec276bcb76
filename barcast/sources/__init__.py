"""Readers and writers: stored tables, uploaded CSV files, scraped JSON lines,
per-ticker CSV export and the versioned price table."""
