"""Landed CSV extracts, read by many tasks although records may span lines.

Whether a line starts a record depends on the quotes before it: inside quotes, a
line break is text. Every split of a file counts its quotes on its own; adding up the
counts over the splits tells each whether it starts inside quotes, and so which of
its lines start records. The same sums number the records in file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelscope.session import stored
from parcelscope.sources.schemas import TABLES, SchemaMismatch

# Fields that stand for a missing value.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN",
               "None", "n/a", "nan", "null")

# A field with the comma before it, quoted or not.
FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, record, text``: the records of the CSV files below ``path``, numbered in the order of file names and lines.

    The first record of a file is its header. Empty lines between records are left out.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("line"), F.col("value").alias("text"))
    in_split = Window.partitionBy("file", "split").orderBy("line")
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))
    before = F.coalesce(F.sum("quotes").over(in_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Lines so far that start a record if the split starts outside quotes (even), or inside (odd).
    counted = stored(lines.withColumn("quotes", quotes).withColumn("odd_start", before % 2)
                     .withColumn("even", F.sum(1 - F.col("odd_start")).over(in_split)).withColumn("odd", F.sum("odd_start").over(in_split)), "csv-lines")

    # One row per split from here.
    splits = counted.groupBy("file", "split").agg(F.sum("quotes").alias("quotes"), F.max("even").alias("even"), F.max("odd").alias("odd"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
    all_earlier = Window.orderBy("file", "split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "split", "inside", F.coalesce(F.sum(F.when(F.col("inside"), F.col("odd")).otherwise(F.col("even"))).over(all_earlier), F.lit(0)).alias("records"))

    # Lines before the first start of a split carry on the last record of the one before.
    placed = counted.join(starts, ["file", "split"]).withColumn("record", F.col("records") + F.when(F.col("inside"), F.col("odd")).otherwise(F.col("even")))
    parts = F.array_sort(F.collect_list(F.struct("split", "line", "text")))
    whole = placed.groupBy("file", "record").agg(F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("text"))
    return whole.withColumn("text", F.regexp_replace("text", r"\r\z", "")).where("text != ''")


def _plain(field: Column) -> Column:
    """A field without the quotes around it; doubled ones inside are single again."""
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).otherwise(field)


def _typed(text: Column, field: T.StructField, table: str) -> Column:
    """``text`` as the declared type; fails on a value that can't be read."""
    if isinstance(field.dataType, T.StringType):
        return text
    value = F.trim(text).try_cast(field.dataType)
    if isinstance(field.dataType, (T.IntegerType, T.LongType)):  # whole numbers of columns with gaps are often exported as 5.0
        number = F.trim(text).try_cast("double")
        value = F.coalesce(value, F.when(number == F.floor(number), number.try_cast(field.dataType)))
    problem = F.concat(F.lit(f"{table}.{field.name}: can't read as {field.dataType.simpleString()}: "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(problem).cast(field.dataType)).otherwise(value)


def read_csv_table(spark: SparkSession, path: str, name: str, null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Read a landed CSV extract (a file, or a folder of files with equal headers) with the declared schema of table ``name``.

    Quotes inside quoted fields are doubled, as spreadsheet exports write them. Columns go by
    name, whatever their order; others are ignored. A field that is one of ``null_tokens`` as
    it stands is NULL, and all other text stays unchanged. A value of the wrong type or a record with too few or too many
    fields is an error. ``seq``, where the table has it and the file doesn't, numbers the records in file order.
    """
    records = stored(csv_records(spark, path), "csv-records")
    first = records.groupBy("file").agg(F.min("record").alias("record"))
    headers = [r["text"] for r in records.join(first, ["file", "record"]).select(F.regexp_replace("text", "^﻿", "").alias("text")).distinct().take(2)]
    if len(headers) != 1:
        raise SchemaMismatch(f"{name}: files have no header or different ones: {headers}")
    split = lambda text: F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(1))
    columns = [c.strip() for c in spark.range(1).select(F.transform(split(F.lit(headers[0])), _plain)).first()[0]]
    missing = [f.name for f in TABLES[name] if f.name not in columns and f.name != "seq"]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {missing}")

    rows = records.join(first.withColumnRenamed("record", "header"), "file").where("record > header").withColumn("fields", split(F.col("text")))
    problem = F.concat(F.lit(f"{name}: a record doesn't have {len(columns)} fields: "), F.left("text", F.lit(200)))
    rows = rows.withColumn("fields", F.when(F.size("fields") == len(columns), F.col("fields")).otherwise(F.raise_error(problem).cast("array<string>")))

    def value(field: T.StructField) -> Column:
        if field.name not in columns:
            return F.col("record")
        text = _plain(F.col("fields")[columns.index(field.name)])
        return _typed(F.when(~text.isin(*null_tokens), text), field, name)
    return rows.select(*(value(f).cast(f.dataType).alias(f.name) for f in TABLES[name]))
