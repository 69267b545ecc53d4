"""Laws between the warehouse tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from admart.model import CHANNEL_KEY, DAY, STAGE_EXPOSURE
from admart.plans import backfill, detail, marts
from admart.sources import read_partitions, read_table


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def sessions(spark, request):
    return read_table(spark, request.getfixturevalue(request.param), "release_session_log")


def rows(df, columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_cube_channel_slice_equals_channel_table(sessions):
    cd = detail.customer_detail(sessions)
    cube = marts.customer_cube(cd).where(F.col("grouping_id") == 7)
    cols = [DAY, *CHANNEL_KEY, "user_count", "total_count"]
    assert rows(cube, cols) == rows(marts.customers_by_channel(sessions), cols)


def test_user_count_never_exceeds_total_count(sessions):
    cube = marts.customer_cube(detail.customer_detail(sessions))
    assert cube.where(F.col("user_count") > F.col("total_count")).count() == 0


def test_rate_joins_keep_the_left_rows(sessions):
    exposure_groups = sessions.where(F.col("release_status") == STAGE_EXPOSURE).select(DAY, *CHANNEL_KEY).distinct().count()
    assert marts.exposure_rate_by_channel_from_log(sessions).count() == exposure_groups
    cd = detail.customer_detail(sessions)
    pairs = marts.exposure_segment_pairs(sessions, cd)
    segments = pairs.select(DAY, *marts.SEGMENT_KEY).distinct().count()
    assert marts.exposure_rate_by_segment(sessions, cd, marts.customer_cube(cd)).count() == segments


def test_one_pass_channel_rates_equal_the_joined_form(sessions):
    cols = [DAY, *CHANNEL_KEY, "exposure_count", "exposure_rates"]
    joined = marts.exposure_rate_by_channel(sessions, marts.customers_by_channel(sessions))
    assert rows(marts.exposure_rate_by_channel_from_log(sessions), cols) == rows(joined, cols)


def test_range_backfill_equals_single_day_backfills(spark, sf_small):
    s = read_table(spark, sf_small, "release_session_log")
    root = tempfile.mkdtemp(prefix="admart-range-")

    def paths(kind):
        return lambda name: os.path.join(root, kind, name)

    backfill.backfill_release_marts(spark, s, "2026-03-10", "2026-03-13", paths("range"))
    for day in ["2026-03-10", "2026-03-11", "2026-03-12"]:
        backfill.backfill_release_marts(spark, s, day, day, paths("days"))
    cd_schema = detail.customer_detail(s).schema
    schemas = {
        "customer_detail": cd_schema,
        "exposure_detail": detail.exposure_detail(s).schema,
        "exposure_enriched": detail.exposure_enriched(s).schema,
        "customers_by_channel": marts.customers_by_channel(s).schema,
        "customer_cube": marts.customer_cube(detail.customer_detail(s)).schema,
    }
    for name, schema in schemas.items():
        a = read_partitions(spark, paths("range")(name), schema)
        b = read_partitions(spark, paths("days")(name), schema)
        assert rows(a, schema.fieldNames()) == rows(b, schema.fieldNames()), name


def test_enriched_from_stored_detail_equals_enriched_from_log(sessions):
    cols = detail.CUSTOMER_DETAIL_COLUMNS
    from_log = detail.exposure_enriched(sessions)
    from_detail = detail.exposure_enriched_from_detail(detail.exposure_detail(sessions), detail.customer_detail(sessions))
    assert rows(from_detail, cols) == rows(from_log, cols)
