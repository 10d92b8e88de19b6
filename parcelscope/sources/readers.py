"""Readers for the raw extracts stored as Parquet; :mod:`landed_csv` reads CSV files.

Columns are selected and cast *by name* against the declared schema,
so extra columns are ignored, column order does not matter and a missing
column is an error reported with the table's name.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelscope.sources.schemas import RAW_TABLES, TABLES, SchemaMismatch


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{table}: missing columns {missing}")
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if actual[field.name] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` conformed to its declared schema."""
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}")
    return conform(spark.read.parquet(table_path(base_dir, name)), TABLES[name], name)


@dataclass(frozen=True)
class RawTables:
    """The eight raw sources of the master base."""

    orders: DataFrame
    items: DataFrame
    reviews: DataFrame
    customers: DataFrame
    sellers: DataFrame
    products: DataFrame
    payments: DataFrame
    geolocation: DataFrame

    def by_source(self) -> dict[str, DataFrame]:
        return {
            "orders": self.orders, "items": self.items, "reviews": self.reviews,
            "customers": self.customers, "sellers": self.sellers,
            "products": self.products, "payments": self.payments,
            "geolocation": self.geolocation,
        }


def load_raw_tables(spark: SparkSession, base_dir: str) -> RawTables:
    """Read all eight raw tables of ``base_dir`` with their declared schemas."""
    t = {name: read_table(spark, base_dir, name) for name in RAW_TABLES}
    return RawTables(
        orders=t["shop_orders"], items=t["order_items"], reviews=t["order_reviews"],
        customers=t["buyers"], sellers=t["sellers"], products=t["products"],
        payments=t["order_payments"], geolocation=t["geolocation"],
    )
