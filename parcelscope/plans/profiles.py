"""Exploration profiles of the master, consolidated and processed bases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.timeparts import whole_days
from parcelscope.operators import profiling
from parcelscope.plans.bases import CONSOLIDATED_TYPES, with_processed_features

DISTANCE = "seller_customer_distance_km"
MIN_SELLER_ROWS = 30


def weight_volume_stats_by_label(consolidated: DataFrame) -> DataFrame:
    stats = profiling.summary_stats(consolidated.where(F.col("is_late").isNotNull()), ["is_late"],
                                    ["product_weight_g", "product_volume_cm3"])
    return stats.select("is_late", "feature", "count", "mean", "median", "std", "min", "max").orderBy("is_late", "feature")


def delivery_deltas_by_label(consolidated: DataFrame) -> DataFrame:
    deltas = consolidated.where(F.col("is_late").isNotNull()).select(
        "is_late",
        whole_days("order_purchase_timestamp", "order_delivered_customer_date").alias("actual_delivery_days"),
        whole_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("delay_vs_estimated_days"))
    stats = profiling.summary_stats(deltas, ["is_late"], ["actual_delivery_days", "delay_vs_estimated_days"],
                                    feature_col="measure")
    return stats.select("is_late", "measure", "count", "mean", "median", "std", "min", "max").orderBy("is_late", "measure")


def label_flag_summary(master: DataFrame) -> DataFrame:
    rows = F.count(F.lit(1))
    heavy = F.count_if(F.col("is_heavy_product") == 1)
    bulky = F.count_if(F.col("is_bulky_product") == 1)
    return master.agg(
        rows.alias("rows"), heavy.cast("bigint").alias("heavy_rows"),
        F.try_divide(heavy.cast("double"), rows).alias("heavy_share"),
        bulky.cast("bigint").alias("bulky_rows"), F.try_divide(bulky.cast("double"), rows).alias("bulky_share"),
        F.count_if(F.col("is_late") == 1).cast("bigint").alias("late_rows"),
        F.count_if(F.col("is_late") == 0).cast("bigint").alias("on_time_rows"),
        F.count_if(F.col("is_late").isNull()).cast("bigint").alias("unlabelled_rows"))


def class_distribution(master: DataFrame) -> DataFrame:
    return profiling.share_table(master, "is_late").orderBy(F.col("is_late").asc_nulls_last())


def categorical_cardinality(processed: DataFrame) -> DataFrame:
    return profiling.exact_distinct_counts(processed, ["customer_state", "product_category_name", "payment_type_main"])


def state_agreement(consolidated: DataFrame) -> DataFrame:
    agree = F.count_if(F.coalesce(F.col("customer_state") == F.col("customer_geo_state"), F.lit(False)))
    return consolidated.agg(F.count(F.lit(1)).alias("rows"), agree.cast("bigint").alias("agreeing_rows"),
                            F.try_divide(agree.cast("double"), F.count(F.lit(1))).alias("agreement_share"))


def base_table_info(consolidated: DataFrame) -> DataFrame:
    return profiling.table_info(consolidated, CONSOLIDATED_TYPES)


def column_describe(processed: DataFrame) -> DataFrame:
    return profiling.describe(processed)


def null_profile(master: DataFrame) -> DataFrame:
    return profiling.null_profile(master).orderBy(F.desc("null_share"), "column_name")


def distance_histogram(consolidated: DataFrame) -> DataFrame:
    return profiling.equal_width_histogram(consolidated, DISTANCE, 100)


def distance_density(consolidated: DataFrame) -> DataFrame:
    return profiling.gaussian_kde(consolidated, DISTANCE, points=200, hist_bins=100)


def box_stats_by_label(consolidated: DataFrame) -> DataFrame:
    return (profiling.box_stats(consolidated.where(F.col("is_late").isNotNull()), ["is_late"],
                                [DISTANCE, "product_weight_g", "product_volume_cm3"])
            .orderBy("is_late", "feature"))


def seller_rates(consolidated: DataFrame, min_rows: int = MIN_SELLER_ROWS) -> DataFrame:
    return (consolidated.where(F.col("seller_id").isNotNull() & F.col("is_late").isNotNull())
            .groupBy("seller_id").agg(F.count(F.lit(1)).alias("rows"), F.avg("is_late").alias("late_rate"))
            .where(F.col("rows") >= min_rows))


def seller_rate_histogram(consolidated: DataFrame) -> DataFrame:
    hist = profiling.equal_width_histogram(seller_rates(consolidated), "late_rate", 30)
    return hist.select("bin", "bin_start", "bin_end", F.col("rows").alias("sellers"))


def score_histogram_by_label(scored: DataFrame, score: str = "seller_late_rate", label: str = "is_late") -> DataFrame:
    data = scored.where(F.col(label).isNotNull()).select(F.col(label).alias("is_late"), score)
    return profiling.equal_width_histogram(data, score, 50, group=["is_late"])


def processed_outlier_audit(consolidated: DataFrame) -> DataFrame:
    featured = with_processed_features(consolidated)
    checks = [
        ("dispatch_window_over_30", F.col("seller_dispatch_window") > 30, F.col("seller_dispatch_window")),
        ("km_per_day_over_200", F.col("km_per_estimated_day") > 200, F.col("km_per_estimated_day")),
        ("zero_day_promise", F.col("estimated_delivery_days") == 0, None),
    ]
    aggs = []
    for name, cond, value in checks:
        aggs.append(F.count_if(cond).cast("bigint").alias(f"{name}__rows"))
        for fn in ("avg", "min", "max"):
            expr = getattr(F, fn)(F.when(cond, value)) if value is not None else F.lit(None).cast("double")
            aggs.append(expr.cast("double").alias(f"{name}__{fn}"))
    wide = featured.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(f"{name}__rows").alias("rows"),
                 F.col(f"{name}__avg").alias("mean"), F.col(f"{name}__min").alias("min"),
                 F.col(f"{name}__max").alias("max")) for name, _, _ in checks]))
    return wide.select(rows.alias("c")).select("c.*")


def comment_profile(master: DataFrame) -> DataFrame:
    msg = F.col("review_comment_message")
    has = msg.isNotNull()
    labelled = F.col("is_late").isNotNull()
    return master.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(msg.isNull().cast("double")).alias("missing_share"),
        F.percentile(F.length(msg), F.lit(0.5)).alias("median_length"),
        F.max(F.length(msg)).cast("bigint").alias("max_length"),
        F.avg(F.when(labelled & has, F.col("is_late").cast("double"))).alias("late_rate_with_comment"),
        F.avg(F.when(labelled & ~has, F.col("is_late").cast("double"))).alias("late_rate_without_comment"))


def approx_buyer_cardinality_by_state(buyers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and HyperLogLog++ distinct-buyer estimate per state (relative SD ``rsd``)."""
    return (buyers.where(F.col("customer_state").isNotNull()).groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.approx_count_distinct("customer_unique_id", rsd).cast("bigint").alias("approx_unique_buyers"))
            .orderBy("customer_state"))


def approx_distance_quantiles_by_state(consolidated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-state distance percentiles from mergeable sketches (rank error <= rows / accuracy)."""
    d = F.col(DISTANCE)
    q = F.percentile_approx(d, F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), F.lit(accuracy))
    return (consolidated.where(F.col("customer_state").isNotNull() & d.isNotNull())
            .groupBy("customer_state").agg(F.count(d).alias("rows"), q.alias("__q"))
            .select("customer_state", "rows", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99"))
            .orderBy("customer_state"))
