"""Labelled value buckets with right-closed edges."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucketize(value: Column, edges: Sequence[float], labels: Sequence[str]) -> tuple[Column, Column]:
    """Return ``(label, position)`` of ``value`` among right-closed buckets.

    Bucket 0 is ``[edges[0], edges[1]]`` (lowest edge included); bucket i > 0
    is ``(edges[i], edges[i+1]]``. A last edge of ``math.inf`` leaves the top
    bucket unbounded. Values outside every bucket, NULL and NaN give NULL.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need exactly one label per pair of adjacent edges")
    label = F.lit(None).cast("string")
    position = F.lit(None).cast("int")
    # Build from the last bucket down so the first matching test wins.
    for i in range(len(labels) - 1, -1, -1):
        lo, hi = edges[i], edges[i + 1]
        cond = (value >= F.lit(lo)) if i == 0 else (value > F.lit(lo))
        if not math.isinf(hi):
            cond = cond & (value <= F.lit(hi))
        cond = cond & ~F.isnan(value)
        label = F.when(cond, F.lit(labels[i])).otherwise(label)
        position = F.when(cond, F.lit(i)).otherwise(position)
    return label, position
