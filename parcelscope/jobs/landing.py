"""Turns landed CSV extracts into the tables that all other jobs read."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from parcelscope.session import scratch_path
from parcelscope.sources.landed_csv import read_csv_table
from parcelscope.sources.readers import table_path
from parcelscope.sources.schemas import RAW_TABLES


def load_landed_csv(spark: SparkSession, csv_dir: str, output_dir: str | None = None) -> str:
    """Read the eight raw extracts (``<csv_dir>/<table>.csv``) and store them as Parquet; returns their folder.

    Fails if an extract is missing or holds a value that can't be read. The folder can be
    given to every other job as its ``data_dir``.
    """
    output_dir = output_dir or scratch_path(spark, "landed")
    for name in RAW_TABLES:
        read_csv_table(spark, os.path.join(csv_dir, f"{name}.csv"), name).write.parquet(table_path(output_dir, name))
    return output_dir
