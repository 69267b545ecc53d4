"""Streaming jobs end with the same rows as their batch counterparts, across batch boundaries and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from admart import jobs
from admart.functions import row_digest
from admart.model import SESSION_LOG_SCHEMA
from admart.plans import detail, landing, loyalty, marts
from admart.plans import reference_sql
from admart.sources import read_table
from admart.streaming import streams
from admart.streaming.sources import run_to_end
from tests.compare import assert_same_rows, duckdb_rows

# Streaming jobs whose final result is a batch table with its own reference statement.
SAME_AS_BATCH = {
    "stream_exposure_detail": "exposure_detail",
    "stream_customers_by_channel": "customers_by_channel",
    "stream_user_scores": "user_scores",
    "stream_action_log_load": "load_action_log_text",
    "stream_exposure_rate_by_channel": "exposure_rate_by_channel",
}


@pytest.mark.parametrize("name", sorted(SAME_AS_BATCH))
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_stream_matches_batch_statement(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result = getattr(jobs, name)(spark, data_dir)
    expected = duckdb_rows(data_dir, reference_sql.load(SAME_AS_BATCH[name]))
    assert_same_rows(result, expected)


def split_into_files(source: str, folder: str, parts: int) -> list[str]:
    """Write the rows of one Parquet file as ``parts`` files of consecutive rows; return their paths."""
    table = pq.read_table(source)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def staged_landing(source: str, parts: int) -> tuple[str, list[str], str]:
    """Split ``source`` into a staging folder; return (empty landing folder, staged files, scratch)."""
    scratch = tempfile.mkdtemp(prefix="admart-stream-")
    staging = os.path.join(scratch, "staging")
    landing_dir = os.path.join(scratch, "landing")
    os.makedirs(staging)
    os.makedirs(landing_dir)
    return landing_dir, split_into_files(source, staging, parts), scratch


def land(files: list[str], landing_dir: str) -> None:
    for f in files:
        os.link(f, os.path.join(landing_dir, os.path.basename(f)))


def run_in_two_sittings(start, source: str, parts: int = 5):
    """Land some files, run one file per batch, stop; land the rest, restart; then run once more idle."""
    landing_dir, files, scratch = staged_landing(source, parts)
    out = os.path.join(scratch, "out")
    ckpt = os.path.join(scratch, "checkpoint")
    land(files[:2], landing_dir)
    run_to_end(start(landing_dir, out, ckpt))
    land(files[2:], landing_dir)
    run_to_end(start(landing_dir, out, ckpt))
    run_to_end(start(landing_dir, out, ckpt))
    return out


@pytest.fixture(scope="module")
def session_source(sf_small):
    return os.path.join(sf_small, "release_session_log.parquet")


def test_customer_counts_survive_restart(spark, sf_small, session_source):
    out = run_in_two_sittings(
        lambda src, o, c: streams.start_customer_counts(spark, src, o, c, max_files=1), session_source
    )
    expected = marts.customers_by_channel(read_table(spark, sf_small, "release_session_log"))
    assert_same_rows(streams.current_customer_counts(spark, out), expected.toPandas())


def test_exposure_rows_survive_restart(spark, sf_small, session_source):
    out = run_in_two_sittings(
        lambda src, o, c: streams.start_exposure_detail(spark, src, o, c, max_files=1), session_source
    )
    expected = detail.exposure_detail(read_table(spark, sf_small, "release_session_log"))
    assert_same_rows(streams.current_exposure_detail(spark, out), expected.toPandas())


def test_session_state_survives_restart(spark, sf_small, session_source):
    out = run_in_two_sittings(
        lambda src, o, c: streams.start_session_state(spark, src, o, c, max_files=1), session_source
    )
    expected = duckdb_rows(sf_small, reference_sql.load("stream_session_state"))
    assert_same_rows(streams.current_session_state(spark, out), expected)


def test_hourly_exposures_survive_restart(spark, sf_small, session_source):
    out = run_in_two_sittings(
        lambda src, o, c: streams.start_hourly_exposures(spark, src, o, c, max_files=1), session_source
    )
    expected = duckdb_rows(sf_small, reference_sql.load("stream_hourly_exposures"))
    assert_same_rows(streams.current_hourly_exposures(spark, out), expected)


def test_user_scores_survive_restart(spark, sf_small):
    out = run_in_two_sittings(
        lambda src, o, c: streams.start_user_scores(spark, src, o, c, max_files=1),
        os.path.join(sf_small, "user_action_log.parquet"),
    )
    expected = loyalty.user_scores(loyalty.user_action_counts(read_table(spark, sf_small, "user_action_log")))
    assert_same_rows(streams.current_user_scores(spark, out), expected.toPandas())


def test_action_log_load_survives_restart(spark, odd_dir):
    landing_dir, files, scratch = staged_landing(os.path.join(odd_dir, "action_log_lines.parquet"), 4)
    out, bad, ckpt = (os.path.join(scratch, n) for n in ("typed", "bad", "checkpoint"))

    def sitting():
        for q in streams.start_action_log_load(spark, landing_dir, out, bad, ckpt, max_files=1):
            run_to_end(q)

    land(files[:1], landing_dir)
    sitting()
    land(files[1:], landing_dir)
    sitting()
    sitting()
    lines = read_table(spark, odd_dir, "action_log_lines")
    assert_same_rows(streams.current_typed_actions(spark, out), landing.typed_actions(lines).toPandas())
    assert_same_rows(streams.current_quarantined_lines(spark, bad), landing.quarantined_lines(lines).toPandas())


def test_row_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame(
        [("a", None), ("a", "null"), ("a", ""), ("a", None)], "x string, y string"
    )
    digests = rows.select(row_digest(["x", "y"]).alias("d"))
    assert digests.distinct().count() == 3


def test_channel_rates_survive_restart(spark, sf_small, session_source):
    out = run_in_two_sittings(
        lambda src, o, c: streams.start_channel_exposure_rates(spark, src, o, c, max_files=1), session_source
    )
    expected = marts.exposure_rate_by_channel_from_log(read_table(spark, sf_small, "release_session_log"))
    assert_same_rows(streams.current_channel_exposure_rates(spark, out), expected.toPandas())


def test_click_matches_survive_restart(spark, sf_small, session_source):
    out = run_in_two_sittings(
        lambda src, o, c: streams.start_click_matching(spark, src, o, c, max_files=1), session_source
    )
    expected = duckdb_rows(sf_small, reference_sql.load("stream_click_matching"))
    assert_same_rows(streams.current_click_matches(spark, out), expected)


def test_a_late_exposure_corrects_a_published_match(spark, tmp_path):
    # Made-up rows, each landing in a file of its own; the stream stops after every one.
    landing_dir, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))

    def land_and_run(status, at, source):
        rows = [("s1", status, "d1", "1", source, "101", "{}", at, "2026-03-01")]
        spark.createDataFrame(rows, SESSION_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing_dir)
        run_to_end(streams.start_click_matching(spark, landing_dir, out, ckpt))
        return [tuple(r) for r in streams.current_click_matches(spark, out).collect()]

    assert land_and_run("04", 1000, "any") == [("s1", 1000, None, None, None, None)]
    assert land_and_run("03", 400, "b") == [("s1", 1000, 400, 600, "b", "101")]
    assert land_and_run("03", 900, "c") == [("s1", 1000, 900, 100, "c", "101")]
    assert land_and_run("03", 900, "a") == [("s1", 1000, 900, 100, "a", "101")]
    assert land_and_run("03", 1001, "a") == [("s1", 1000, 900, 100, "a", "101")]


def test_late_exposures_move_the_time_a_cap_is_reached(spark, tmp_path):
    # Made-up exposures of one device and ad, hours apart; each batch lands after the stream has stopped.
    landing_dir, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    hour = 3_600_000

    def land_and_run(*times):
        rows = [(f"s{t}", "03", "d1", "1", "a", "101", '{"aid":"x"}', t, "2026-03-01") for t in times]
        spark.createDataFrame(rows, SESSION_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing_dir)
        run_to_end(streams.start_frequency_cap(spark, landing_dir, out, ckpt))
        return [tuple(r) for r in streams.current_capped_devices(spark, out).collect()]

    assert land_and_run(10 * hour, 20 * hour) == []
    assert land_and_run(10 * hour) == []
    assert land_and_run(30 * hour) == [("d1", "x", 3, 30 * hour)]
    assert land_and_run(5 * hour, 5 * hour + 1) == [("d1", "x", 5, 10 * hour)]
