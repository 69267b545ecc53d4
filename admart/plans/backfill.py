"""Backfills: build the warehouse tables for a range of days in one distributed pass.

The range is validated before anything is read or written. Every table keeps
the day in all its keys, so the days of a range never mix, and each table is
written with dynamic partition overwrite, replacing only the selected days; a
selected day without rows is emptied.
Later layers read the written detail tables back (restricted to the days just
written by partition pruning, so a partition left by an earlier run never
counts) instead of recomputing them, which also cuts the lineage between
layers; a rerun, or a restart after a stop, rewrites the same partitions with
the same rows.
"""

from __future__ import annotations

import logging
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.model import DAY
from admart.operators.days import calendar_day_frame, calendar_days, day_range_bounds, filter_day_range
from admart.plans import detail, loyalty, marts
from admart.sources import empty_days, read_partitions, stored_days, write_partitions

log = logging.getLogger(__name__)

RELEASE_TABLES = [
    "customer_detail",
    "exposure_detail",
    "exposure_enriched",
    "customers_by_channel",
    "customer_cube",
    "exposure_rate_by_channel",
    "exposure_rate_by_segment",
]
TIER_TABLES = ["user_action_counts", "user_scores", "user_tiers"]


def _day_counts(stored: dict[str, DataFrame], days: DataFrame) -> DataFrame:
    """One row per table and selected calendar day with the stored row count (0 when none)."""
    counts = reduce(
        DataFrame.unionByName,
        [df.groupBy(DAY).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), DAY, "row_count")
         for name, df in stored.items()],
    )
    names = F.array(*[F.lit(n) for n in stored])
    grid = days.select(F.explode(names).alias("table_name"), DAY)
    return grid.join(counts, ["table_name", DAY], "left").select(
        "table_name", DAY, F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )


def _flag_empty(name: str, days: list[str]) -> None:
    """Log the selected days for which the table got no rows."""
    for day in days:
        log.warning("backfill produced no rows for %s on %s", name, day)


def _storing(selected: list[str], table_path: Callable[[str], str]) -> Callable[..., DataFrame]:
    """A function that writes a table and reads back the days written.

    Selected days without rows are logged, and lose the rows of earlier runs.
    """

    def store(df: DataFrame, name: str) -> DataFrame:
        path = table_path(name)
        days = write_partitions(df, path)
        without_rows = sorted(set(selected) - set(days))
        _flag_empty(name, without_rows)
        empty_days(df, path, sorted(set(without_rows) & set(stored_days(df.sparkSession, path))))
        return read_partitions(df.sparkSession, path, df.schema, days)

    return store


def _release_tables(s: DataFrame, days: list[str], table_path: Callable[[str], str]) -> dict[str, DataFrame]:
    store = _storing(days, table_path)
    stored: dict[str, DataFrame] = {}
    stored["customer_detail"] = store(detail.customer_detail(s), "customer_detail")
    stored["exposure_detail"] = store(detail.exposure_detail(s), "exposure_detail")
    cd, ed = stored["customer_detail"], stored["exposure_detail"]
    stored["exposure_enriched"] = store(
        detail.exposure_enriched_from_detail(ed, cd), "exposure_enriched"
    )
    stored["customers_by_channel"] = store(marts.customers_by_channel(cd), "customers_by_channel")
    stored["customer_cube"] = store(marts.customer_cube(cd), "customer_cube")
    stored["exposure_rate_by_channel"] = store(
        marts.exposure_rate_by_channel(ed, stored["customers_by_channel"]), "exposure_rate_by_channel"
    )
    stored["exposure_rate_by_segment"] = store(
        marts.exposure_rate_by_segment_from_enriched(stored["exposure_enriched"], stored["customer_cube"]),
        "exposure_rate_by_segment",
    )
    return stored


def backfill_release_marts(
    spark: SparkSession,
    sessions: DataFrame,
    begin: str,
    end: str,
    table_path: Callable[[str], str],
) -> DataFrame:
    """Build and write the seven release tables for the days in [begin, end) (or begin alone).

    ``table_path(name)`` gives each table's folder. Returns one row per table
    and selected calendar day with the stored row count; days with no rows
    are also logged.
    """
    day_range_bounds(begin, end)
    stored = _release_tables(filter_day_range(sessions, begin, end), calendar_days(begin, end), table_path)
    return _day_counts(stored, calendar_day_frame(spark, begin, end)).checkpoint()


def refresh_release_days(
    spark: SparkSession,
    sessions: DataFrame,
    days: list[str],
    table_path: Callable[[str], str],
) -> DataFrame:
    """Rebuild the seven release tables for an explicit list of days (for example after a late batch).

    Returns row counts as ``backfill_release_marts`` does, but the tables are
    only read to count them if the counts are.
    """
    for d in days:
        day_range_bounds(d, d)
    stored = _release_tables(sessions.where(F.col(DAY).isin(days)), days, table_path)
    day_frame = spark.createDataFrame([(d,) for d in sorted(set(days))], f"{DAY} string")
    return _day_counts(stored, day_frame)


def backfill_user_tiers(
    spark: SparkSession,
    actions: DataFrame,
    begin: str,
    end: str,
    table_path: Callable[[str], str],
) -> DataFrame:
    """Build and write action counts, scores and tiers for the selected days."""
    day_range_bounds(begin, end)
    a = filter_day_range(actions, begin, end)
    store = _storing(calendar_days(begin, end), table_path)
    stored: dict[str, DataFrame] = {}
    stored["user_action_counts"] = store(loyalty.user_action_counts(a), "user_action_counts")
    stored["user_scores"] = store(loyalty.user_scores(stored["user_action_counts"]), "user_scores")
    stored["user_tiers"] = store(loyalty.user_tiers(stored["user_scores"]), "user_tiers")
    return _day_counts(stored, calendar_day_frame(spark, begin, end)).checkpoint()
