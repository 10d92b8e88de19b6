"""Shared pieces of the corpus operators: tables, stored intermediates, word counts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.session import scratch_path

# A word is a maximal run of characters other than space, tab, line breaks,
# vertical tab and form feed.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts lineage without depending on any one executor: a lost executor's
    work is read again from the stored files.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Batches cut smaller, since what a step makes of texts takes several times their memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def unit_hash(*values: Column) -> Column:
    """A reproducible number in (0, 1) from the values: the same rows give the same number in every run."""
    top_bits = F.shiftrightunsigned(F.xxhash64(*values), 12).cast("double")
    return (top_bits + 0.5) / F.lit(float(2 ** 52))
