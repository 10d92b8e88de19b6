"""Keeps a stored consolidated base up to date as newer raw extracts arrive.

Every load leaves a fingerprint of each key of each raw table. The next load
compares fingerprints, follows changed keys through the joins to the orders they touch,
and builds only those orders anew. The base is stored in one part per purchase
month; a load writes the parts that hold a new or changed row and lists for the others the files
they already have. Nothing is overwritten: the list is written last, so a load that
fails leaves the base as it was.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.plans.bases import CONSOLIDATED_COLUMNS, CONSOLIDATED_TYPES, build_consolidated_base
from parcelscope.plans.master import build_master_base
from parcelscope.session import stored
from parcelscope.sources.readers import RawTables

STORED = ", ".join(f"{c} {CONSOLIDATED_TYPES[c]}" for c in CONSOLIDATED_COLUMNS) + ", load int"
DISTANCE = "seller_customer_distance_km"

# The column by which the joins find the rows of each raw table.
KEYS = {"orders": "order_id", "items": "order_id", "reviews": "order_id", "payments": "order_id", "customers": "customer_id",
        "sellers": "seller_id", "products": "product_id", "geolocation": "geolocation_zip_code_prefix"}


def fingerprints(raw: RawTables) -> DataFrame:
    """``source, key, rows, print``: the same only while a key has the same rows, in whatever order."""
    parts = []
    for source, df in raw.by_source().items():
        row = F.xxhash64(*(F.struct(F.col(c).isNull(), F.col(c)) for c in df.columns)).cast("decimal(20,0)")
        parts.append(df.groupBy(F.lit(source).alias("source"), F.col(KEYS[source]).cast("string").alias("key")).agg(F.count("*").alias("rows"), F.sum(row).alias("print")))
    return reduce(DataFrame.unionByName, parts)


def touched_orders(raw: RawTables, before: DataFrame, now: DataFrame) -> DataFrame:
    """``order_id`` of every order that a new, changed or vanished row can alter."""
    same = ["source", "key", "rows", "print"]
    alike = F.struct(*same[2:])
    changed = stored(before.select("source", "key", alike.alias("then")).join(now.select("source", "key", alike.alias("now")), ["source", "key"], "full")
                     .where(~F.col("then").eqNullSafe(F.col("now"))).select("source", "key"), "changed-keys")
    keys = lambda *sources: changed.where(F.col("source").isin(*sources)).select("key").distinct()

    def following(df: DataFrame, column: str, source: str, out: str) -> DataFrame:
        return df.join(keys(source), F.col(column).cast("string") == F.col("key"), "left_semi").select(F.col(out).alias("key"))

    at_zip = following(raw.customers, "customer_zip_code_prefix", "geolocation", "customer_id")
    buyers = keys("customers").unionByName(at_zip).distinct()
    sellers = keys("sellers").unionByName(following(raw.sellers, "seller_zip_code_prefix", "geolocation", "seller_id")).distinct()
    return (keys("orders", "items", "reviews", "payments")
            .unionByName(raw.orders.join(buyers, F.col("customer_id") == F.col("key"), "left_semi").select(F.col("order_id").alias("key")))
            .unionByName(raw.items.join(sellers, F.col("seller_id") == F.col("key"), "left_semi").select(F.col("order_id").alias("key")))
            .unionByName(following(raw.items, "product_id", "products", "order_id"))
            .distinct().withColumnRenamed("key", "order_id"))


def build_orders(raw: RawTables, orders: DataFrame) -> DataFrame:
    """The consolidated rows of the given orders."""
    of_orders = {name: getattr(raw, name).join(orders, "order_id", "left_semi") for name in ("orders", "items", "reviews", "payments")}
    return build_consolidated_base(build_master_base(replace(raw, **of_orders)))


def with_first_load(old: DataFrame, new: DataFrame, load: int) -> DataFrame:
    """``new`` rows with the load that first stored them: that of an equal ``old`` row, if one is left, else ``load``.

    Distances come from averages, whose last digits vary from run to run; they are equal within a millionth.
    """
    exact = [c for c in CONSOLIDATED_COLUMNS if c != DISTANCE]
    both = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumns({"load": F.lit(load), "is_new": F.lit(True)}))
    by_distance = Window.partitionBy(*exact).orderBy(DISTANCE)
    last = F.lag(DISTANCE).over(by_distance)
    differs = F.coalesce(F.col(DISTANCE) - last > 1e-6 * F.col(DISTANCE), last.isNull() & F.col(DISTANCE).isNotNull())
    both = both.withColumn("step", differs.cast("int")).withColumn("distance_group", F.sum("step").over(by_distance.rowsBetween(Window.unboundedPreceding, 0)))
    alike = Window.partitionBy(*exact, "distance_group")
    both = both.withColumn("loads", F.array_sort(F.collect_list(F.when(~F.col("is_new"), F.col("load"))).over(alike)))
    numbered = both.where("is_new").withColumn("copy", F.row_number().over(alike.orderBy(F.lit(1))))
    return numbered.select(*CONSOLIDATED_COLUMNS, F.coalesce(F.get("loads", F.col("copy") - 1), F.lit(load)).cast("int").alias("load"))


def _loads(spark: SparkSession, base_dir: str) -> list[int]:
    """Numbers of the complete loads below ``base_dir``, ascending."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{base_dir}/parts-*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(int(f.getPath().getParent().getName().split("-")[1]) for f in found)


def _parts(spark: SparkSession, base_dir: str, load: int) -> dict[str, int]:
    """The load that wrote each month's part, as of ``load``."""
    return {r["month"]: r["written"] for r in spark.read.schema("month string, written int").parquet(f"{base_dir}/parts-{load}").collect()}


def read_base(spark: SparkSession, base_dir: str, months: set[str] | None = None) -> DataFrame:
    """The stored base (or some of its months), with the ``load`` that first stored each row."""
    loads = _loads(spark, base_dir)
    parts = _parts(spark, base_dir, loads[-1]) if loads else {}
    paths = [f"{base_dir}/rows-{written}/month={month}" for month, written in sorted(parts.items()) if months is None or month in months]
    return spark.read.schema(STORED).parquet(*paths) if paths else spark.createDataFrame([], STORED)


def refresh_base(spark: SparkSession, raw: RawTables, base_dir: str) -> list[str]:
    """Bring the base below ``base_dir`` up to date with ``raw``; returns the months whose parts were written.

    The first load stores everything. A load without changes writes nothing.
    """
    loads = _loads(spark, base_dir)
    load = loads[-1] + 1 if loads else 1
    now = stored(fingerprints(raw), "fingerprints")
    parts: dict[str, int] = {}
    month = F.date_format("order_purchase_timestamp", "yyyy-MM")
    if loads:
        touched = stored(touched_orders(raw, spark.read.schema(now.schema).parquet(f"{base_dir}/fingerprints-{loads[-1]}"), now), "touched-orders")
        if touched.isEmpty():
            return []
        parts = _parts(spark, base_dir, loads[-1])
        old = read_base(spark, base_dir)
        replaced = stored(old.join(touched, "order_id", "left_semi").select(*old.columns), "replaced-rows")
        rebuilt = stored(with_first_load(replaced, build_orders(raw, touched), load), "rebuilt-rows")
        # A month stays as it is if its rows came out as they were.
        count = lambda df, name: df.groupBy(month.alias("month")).agg(F.count("*").alias(name), F.count_if(F.col("load") == load).alias(f"{name}_new"))
        changed = count(rebuilt, "after").join(count(replaced, "before"), "month", "full").where("after_new > 0 OR NOT after <=> before")
        months = {r["month"] for r in changed.select("month").collect()}
        kept = read_base(spark, base_dir, months).join(touched, "order_id", "left_anti").select(*old.columns)
        rows = kept.unionByName(rebuilt.where(month.isin(*months)))
    else:
        rows = build_consolidated_base(build_master_base(raw)).withColumn("load", F.lit(load))
        months = None
    if months is None or months:
        rows.withColumn("month", month).repartition("month", F.pmod(F.xxhash64("order_id"), F.lit(16))).write.partitionBy("month").parquet(f"{base_dir}/rows-{load}")
        written = {r["month"] for r in spark.read.parquet(f"{base_dir}/rows-{load}").select(F.col("month").cast("string")).distinct().collect()} if not rows.isEmpty() else set()
        parts = {m: w for m, w in parts.items() if months is not None and m not in months} | {m: load for m in written}
    now.write.parquet(f"{base_dir}/fingerprints-{load}")
    spark.createDataFrame(sorted(parts.items()), "month string, written int").coalesce(1).write.parquet(f"{base_dir}/parts-{load}")
    return sorted(m for m, w in parts.items() if w == load)
