"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame."""
