"""Calendar and elapsed-time expressions on zoneless timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, floored: -1 h gives -1, 23 h gives 0.

    ``datediff`` counts midnights and ``timestamp_diff(DAY)`` truncates towards
    zero; neither is the floor of the elapsed time. NULL when either is NULL.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def weekday_monday0(ts: Column | str) -> Column:
    """Day of the week with Monday 0 to Sunday 6."""
    return F.weekday(_col(ts))


def is_weekend(ts: Column | str) -> Column:
    """1 for Saturday and Sunday, else 0; NULL stays NULL."""
    wd = weekday_monday0(ts)
    return F.when(wd.isNull(), F.lit(None).cast("int")).otherwise(wd.isin(5, 6).cast("int"))


def year_month(ts: Column | str) -> Column:
    """'YYYY-MM' of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
