"""Runnable jobs: each takes a Spark session and the folder holding the lake's tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame."""
