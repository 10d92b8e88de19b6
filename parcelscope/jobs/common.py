"""Shared inputs of the jobs: raw tables and the three bases, built lazily."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parcelscope.plans.bases import build_consolidated_base, build_processed_base
from parcelscope.plans.master import build_master_base
from parcelscope.session import checkpoint_root, stored
from parcelscope.sources.readers import RawTables, load_raw_tables, read_table


# Processed bases already stored by this process, per session and input version.
_STORED: dict[tuple, tuple[SparkSession, DataFrame]] = {}


def input_version(spark: SparkSession, data_dir: str) -> tuple:
    """Names, sizes and change times of the files below ``data_dir``: equal only while the inputs are."""
    path = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def raw(spark: SparkSession, data_dir: str) -> RawTables:
    return load_raw_tables(spark, data_dir)


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master base as a plan: each job runs only the joins and columns that it uses."""
    return build_master_base(raw(spark, data_dir))


def consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_consolidated_base(master(spark, data_dir))


def processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed base, stored once for as long as the inputs stay as they are: most model jobs read it several times."""
    key = (id(spark), input_version(spark, data_dir))
    held = _STORED.get(key)
    if held is None or held[0] is not spark:
        base = build_processed_base(consolidated(spark, data_dir))
        held = _STORED[key] = (spark, stored(base, "processed"))
    return held[1]


materialized = stored


def output_path(spark: SparkSession, name: str, output_dir: str | None = None) -> str:
    """Where a job writes its table: ``output_dir`` or a folder under the checkpoint root."""
    base = output_dir or os.path.join(checkpoint_root(spark), "parcelscope-output")
    return os.path.join(base, name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)
