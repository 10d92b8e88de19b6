"""Reproducible 32-bit row hashes for splits, folds and random baselines.

``row_hash(salt, key)`` is the integer value of the first eight hex digits of
the MD5 of the UTF-8 text ``salt + ':' + key``. It does not depend on
partitioning or on the engine, so a split made here can be recomputed in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2 ** 32


def row_hash(salt: str, key: Column) -> Column:
    digest = F.md5(F.concat(F.lit(salt), F.lit(":"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def item_key(order_id: str = "order_id", order_item_id: str = "order_item_id") -> Column:
    """Row key of an order item: ``order_id + ':' + order_item_id`` in decimal."""
    return F.concat(F.col(order_id), F.lit(":"), F.col(order_item_id).cast("string"))
