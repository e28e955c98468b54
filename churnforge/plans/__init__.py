"""Jobs over a folder of raw Parquet tables: each takes ``(spark, base_dir)`` and returns a DataFrame."""
