"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw extracts as ``<table>.parquet``. Every job reads
whole tables and builds its result with Spark; nothing is sampled or capped
except where a top-k report is the point of the job.
"""
