"""Readers and writers: declared schemas, CSV quirks and round trips."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest

from parcelscope.jobs.landing import load_landed_csv
from parcelscope.sources.landed_csv import csv_records, read_csv_table
from parcelscope.sources.readers import conform, read_table
from parcelscope.sources.schemas import RAW_TABLES, SELLERS, SchemaMismatch


def test_csv_reader_handles_bom_quotes_newlines_and_na(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    path = os.path.join(folder, "reviews.csv")
    # Made-up review rows for the test, with a byte-order mark, a quoted line break,
    # doubled quotes and an NA token.
    text = ("﻿review_id,order_id,review_score,review_comment_title,review_comment_message,"
            "review_creation_date,review_answer_timestamp,seq\n"
            'r1,o1,5,,"linha um\nlinha ""dois""",2023-01-01 00:00:00,2023-01-02 10:00:00,1\n'
            "r2,o2,4,,NA,2023-01-03 00:00:00,2023-01-04 10:00:00,2\n")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = read_csv_table(spark, path, "order_reviews").orderBy("seq").collect()
    assert len(rows) == 2
    assert rows[0].review_comment_message == 'linha um\nlinha "dois"'
    assert rows[1].review_comment_message is None and rows[1].review_score == 4


def test_csv_zip_with_leading_zero(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    path = os.path.join(folder, "sellers.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01037,sao paulo,SP\n")
    assert read_csv_table(spark, path, "sellers").first().seller_zip_code_prefix == 1037


def test_conform_rejects_missing_columns(spark):
    df = spark.createDataFrame([("s1",)], "seller_id string")
    with pytest.raises(SchemaMismatch):
        conform(df, SELLERS, "sellers")


def test_records_across_many_splits(spark):
    """Made-up records with line breaks, quotes and commas, cut at every few bytes."""
    rng = random.Random(2)
    rows = [["".join(rng.choice(['a', 'é', '"', ",", "\n", "\r\n", " ", "NA"]) for _ in range(rng.randint(0, 12))) for _ in range(3)] for _ in range(400)]
    rows = [r for r in rows if any(r)]
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "t.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        csv.writer(fh, lineterminator="\n").writerows([["x", "y", "z"], *rows])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    try:
        found = csv_records(spark, path).orderBy("record").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    got = [next(csv.reader([r["text"]])) if "\n" not in r["text"] else next(csv.reader(r["text"].splitlines(keepends=True))) for r in found]
    assert got == [["x", "y", "z"], *rows]


def test_text_stays_and_bad_values_fail(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    head = "payment_type,order_id,payment_sequential,payment_installments,payment_value,more\r\n"
    for part, lines in enumerate(['"  ",o1,1,2.0,3.5,\r\n na,o2,1,,1,x\r\n', '"a,""b""\r\n",NULL,1,1,1,x\r\n\r\n']):
        with open(os.path.join(folder, f"part-{part}.csv"), "w", encoding="utf-8", newline="") as fh:
            fh.write(head + lines)
    rows = read_csv_table(spark, folder, "order_payments").orderBy("seq").collect()
    assert [(r["payment_type"], r["order_id"], r["payment_installments"]) for r in rows] == [("  ", "o1", 2), (" na", "o2", None), ('a,"b"\r\n', None, 1)]
    bad = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "o.csv")
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write(",".join(f.name for f in RAW_TABLES["shop_orders"]) + "\no,c,delivered,2023-13-45 00:00:00,,,,\n")
    with pytest.raises(Exception, match="order_purchase_timestamp: can't read"):
        read_csv_table(spark, bad, "shop_orders").collect()


def test_all_extracts_are_stored(spark):
    landed = tempfile.mkdtemp(prefix="csv-test-")
    for name, schema in RAW_TABLES.items():
        with open(os.path.join(landed, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write(",".join(f.name for f in schema if f.name != "seq") + "\n" + "," * (len([f for f in schema if f.name != "seq"]) - 1) + "\n")
    out = load_landed_csv(spark, landed)
    for name, schema in RAW_TABLES.items():
        rows = read_table(spark, out, name)
        assert rows.count() == 1 and rows.schema == schema
