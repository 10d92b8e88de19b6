"""Model inputs for late-delivery classifiers.

Fitting happens on training rows only: one-hot levels and median fills are
learned there and applied to every row. The fitted pieces are small tables
(a vocabulary and one median per column); they are read once to build the
list of feature expressions, and the rows themselves never leave Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.cleaning import fit_medians
from parcelscope.operators.encoding import fit_one_hot, one_hot_columns

CATEGORICAL = ["customer_state", "product_category_name", "payment_type_main"]
NUMERIC = [
    "product_weight_g", "seller_customer_distance_km", "product_volume_cm3", "is_heavy_product",
    "is_bulky_product", "estimated_delivery_dow", "purchase_month", "purchase_dayofweek", "purchase_hour",
    "purchase_is_weekend", "estimated_delivery_days", "seller_dispatch_window", "km_per_estimated_day",
    "seller_late_rate",
]
LABEL = "is_late"
KEYS = ["order_id", "order_item_id"]


@dataclass
class FeatureSpec:
    """A fitted feature layout: numeric columns with their medians, then one-hot levels."""

    numeric: list[str]
    medians: dict[str, float | None]
    levels: list[tuple[str, str | None, int, str]]

    @property
    def names(self) -> list[str]:
        return list(self.numeric) + [name for _, _, _, name in self.levels]

    def columns(self) -> list:
        """Feature expressions named ``__f0``, ``__f1``, ... in slot order."""
        cols = []
        for c in self.numeric:
            m = self.medians.get(c)
            v = F.col(c).cast("double")
            fill = F.lit(m if m is not None else 0.0)
            cols.append(F.when(v.isNull() | F.isnan(v), fill).otherwise(v))
        cols += one_hot_columns(self.levels)
        return [c.alias(f"__f{i}") for i, c in enumerate(cols)]

    def assemble(self, df: DataFrame, keep: list[str], out: str = "features") -> DataFrame:
        """Rows of ``df`` with ``keep`` columns and the assembled feature vector."""
        slots = [f"__f{i}" for i in range(len(self.names))]
        wide = df.select(*keep, *self.columns())
        return VectorAssembler(inputCols=slots, outputCol=out).transform(wide).select(*keep, out)


def fit_features(train: DataFrame, numeric: list[str] | None = None,
                 categorical: list[str] | None = None) -> FeatureSpec:
    numeric = list(numeric or NUMERIC)
    categorical = list(categorical if categorical is not None else CATEGORICAL)
    medians = {r["feature"]: r["median"] for r in fit_medians(train, numeric).collect()}
    levels = [(r["column_name"], r["value"], r["slot"], r["feature_name"])
              for r in fit_one_hot(train, categorical).collect()] if categorical else []
    order = {c: i for i, c in enumerate(categorical)}
    levels.sort(key=lambda t: (order[t[0]], t[2]))
    return FeatureSpec(numeric=numeric, medians=medians, levels=levels)
