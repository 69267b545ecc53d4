"""Physical plans: filters and columns reach the scan, no Python evaluation, no cartesian products."""

from __future__ import annotations

import contextlib
import io
import os
import re
import tempfile

import pytest

from admart.operators import filter_day_range
from admart.plans import approx, detail, marts
from admart.sources import read_partitions, read_table, write_partitions


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def sessions(spark, sf_small):
    return read_table(spark, sf_small, "release_session_log")


def test_stage_filter_and_columns_reach_the_scan(sessions):
    text = plan_text(detail.customer_detail(sessions))
    assert "PushedFilters: [IsNotNull(release_status), EqualTo(release_status,01)]" in text
    # The channel counts read only the columns they use, never the payload.
    counts = plan_text(marts.customers_by_channel(sessions))
    assert "exts" not in counts.split("ReadSchema:")[1].splitlines()[0]


def test_channel_rates_scan_the_log_once(sessions):
    text = plan_text(marts.exposure_rate_by_channel_from_log(sessions))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1


def test_day_range_prunes_partitions(spark, sessions):
    path = os.path.join(tempfile.mkdtemp(prefix="admart-plan-"), "customer_detail")
    cd = detail.customer_detail(sessions)
    write_partitions(cd, path)
    stored = filter_day_range(read_partitions(spark, path, cd.schema), "2026-03-03", "2026-03-05")
    text = plan_text(stored)
    assert "PartitionFilters: [isnotnull(bdp_day" in text
    assert "2026-03-03" in text.split("PartitionFilters:")[1].splitlines()[0]


def test_payload_fields_are_read_together_and_repeated_keys_give_the_first_value(spark):
    # Payloads made up for the test.
    texts = ['{"idcard":"a","aid":1.50}', '{"idcard":"a","idcard":"b"}', '{"idcard":null,"idcard":"b"}', '{"\\u0069dcard":"a","idcard":"b"}', "{}", '{"idcard":', None]
    read = detail.with_payload(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, exts string"), ["idcard", "aid"])
    assert [(r.idcard, r.aid) for r in read.orderBy("n").collect()] == [("a", "1.5"), ("a", None), ("b", None), ("a", None), (None, None), (None, None), (None, None)]
    assert "json_tuple" in read._jdf.queryExecution().executedPlan().toString()
