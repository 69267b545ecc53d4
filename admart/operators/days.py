"""Selecting days and funnel stages.

Day filters compare the bare ``bdp_day`` column with literals so that they
reach the Parquet scan as pushed filters (and as partition filters on
day-partitioned tables).
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.model import DAY

_DAY_TEXT = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _parse_day(text: str) -> dt.date:
    if not isinstance(text, str) or not _DAY_TEXT.match(text):
        raise ValueError(f"day must be yyyy-MM-dd text, got {text!r}")
    try:
        return dt.date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"not a calendar day: {text!r}") from exc


def day_range_bounds(begin: str, end: str, end_inclusive: bool = False) -> tuple[str, str, bool]:
    """Validate a day range and return (first day, bound, bound included).

    Days run from ``begin`` up to but excluding ``end``; when the two are equal
    the single day ``begin`` is selected. A reversed range or any text other
    than ``yyyy-MM-dd`` raises ValueError.
    """
    b, e = _parse_day(begin), _parse_day(end)
    if e < b:
        raise ValueError(f"reversed day range: {begin} .. {end}")
    if b == e:
        return begin, end, True
    return begin, end, end_inclusive


def calendar_days(begin: str, end: str, end_inclusive: bool = False) -> list[str]:
    """The calendar days a range selects, oldest first."""
    first, bound, inclusive = day_range_bounds(begin, end, end_inclusive)
    b, e = dt.date.fromisoformat(first), dt.date.fromisoformat(bound)
    n = (e - b).days + (1 if inclusive else 0)
    return [(b + dt.timedelta(days=i)).isoformat() for i in range(n)]


def calendar_day_frame(spark: SparkSession, begin: str, end: str, end_inclusive: bool = False) -> DataFrame:
    """One row per selected calendar day, as a small DataFrame built by Spark."""
    first, bound, inclusive = day_range_bounds(begin, end, end_inclusive)
    last = F.lit(bound).cast("date") if inclusive else F.date_sub(F.lit(bound).cast("date"), 1)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first).cast("date"), last)).alias("d")
    ).select(F.date_format("d", "yyyy-MM-dd").alias(DAY))


def filter_day(df: DataFrame, day: str) -> DataFrame:
    """Keep one day."""
    return df.where(F.col(DAY) == F.lit(day))


def filter_day_range(df: DataFrame, begin: str, end: str, end_inclusive: bool = False) -> DataFrame:
    """Keep the days of a validated range: [begin, end), or only begin when both are equal."""
    first, bound, inclusive = day_range_bounds(begin, end, end_inclusive)
    upper = F.col(DAY) <= F.lit(bound) if inclusive else F.col(DAY) < F.lit(bound)
    return df.where((F.col(DAY) >= F.lit(first)) & upper)


def filter_stage(df: DataFrame, *codes: str) -> DataFrame:
    """Keep rows whose release_status is exactly one of the given stage codes."""
    if len(codes) == 1:
        return df.where(F.col("release_status") == F.lit(codes[0]))
    return df.where(F.col("release_status").isin(*codes))
