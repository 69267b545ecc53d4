"""Backfills: validated ranges, per-day agreement with the single jobs, reruns and untouched days."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from admart import jobs
from admart.model import DAY
from admart.operators.days import calendar_days, day_range_bounds, filter_day_range
from admart.plans import backfill, detail, loyalty, marts
from admart.runtime import table_path
from admart.sources import read_partitions, read_table, write_partitions


def table_paths():
    root = tempfile.mkdtemp(prefix="admart-backfill-")
    return lambda name: os.path.join(root, name)


@pytest.mark.parametrize("begin,end", [("2026-03-05", "2026-03-02"), ("2026/03/01", "2026-03-02"), ("2026-02-30", "2026-03-02")])
def test_bad_ranges_fail_before_writing(begin, end):
    with pytest.raises(ValueError):
        day_range_bounds(begin, end)


def test_range_bounds():
    assert calendar_days("2026-03-01", "2026-03-04") == ["2026-03-01", "2026-03-02", "2026-03-03"]
    assert calendar_days("2026-03-01", "2026-03-01") == ["2026-03-01"]


def counts_by_day(df):
    return {r[DAY]: r["n"] for r in df.groupBy(DAY).agg(F.count(F.lit(1)).alias("n")).collect()}


def test_release_backfill_matches_single_jobs_and_reruns(spark, sf_small):
    sessions = read_table(spark, sf_small, "release_session_log")
    paths = table_paths()
    begin, end = "2026-03-03", "2026-03-08"
    report = backfill.backfill_release_marts(spark, sessions, begin, end, paths)
    got = {(r["table_name"], r[DAY]): r["row_count"] for r in report.collect()}
    days = calendar_days(begin, end)
    assert {d for _, d in got} == set(days)

    s = filter_day_range(sessions, begin, end)
    cd = detail.customer_detail(s)
    expected_tables = {
        "customer_detail": cd,
        "exposure_detail": detail.exposure_detail(s),
        "exposure_enriched": detail.exposure_enriched(s),
        "customers_by_channel": marts.customers_by_channel(cd),
        "customer_cube": marts.customer_cube(cd),
        "exposure_rate_by_channel": marts.exposure_rate_by_channel(s, marts.customers_by_channel(cd)),
        "exposure_rate_by_segment": marts.exposure_rate_by_segment(s, cd, marts.customer_cube(cd)),
    }
    for name, df in expected_tables.items():
        per_day = counts_by_day(df)
        for d in days:
            assert got[(name, d)] == per_day.get(d, 0), (name, d)
        stored = read_partitions(spark, paths(name), df.schema)
        assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr), name

    # A rerun gives the same tables; a later single-day run leaves the other days untouched.
    backfill.backfill_release_marts(spark, sessions, begin, end, paths)
    backfill.backfill_release_marts(spark, sessions, "2026-03-05", "2026-03-05", paths)
    for name, df in expected_tables.items():
        stored = read_partitions(spark, paths(name), df.schema)
        assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr), name


def test_tier_backfill_matches_single_jobs(spark, odd_dir):
    actions = read_table(spark, odd_dir, "user_action_log")
    paths = table_paths()
    begin, end = "2026-03-01", "2026-03-31"
    report = {(r["table_name"], r[DAY]): r["row_count"] for r in backfill.backfill_user_tiers(spark, actions, begin, end, paths).collect()}
    a = filter_day_range(actions, begin, end)
    counts = loyalty.user_action_counts(a)
    scores = loyalty.user_scores(counts)
    for name, df in {"user_action_counts": counts, "user_scores": scores, "user_tiers": loyalty.user_tiers(scores)}.items():
        per_day = counts_by_day(df)
        for d in calendar_days(begin, end):
            assert report[(name, d)] == per_day.get(d, 0), (name, d)
        stored = read_partitions(spark, paths(name), df.schema)
        assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_days_that_left_the_log_are_not_counted_again(spark, sf_small):
    sessions = read_table(spark, sf_small, "release_session_log")
    paths = table_paths()
    begin, end = "2026-03-03", "2026-03-06"
    backfill.backfill_release_marts(spark, sessions, begin, end, paths)

    def stored():
        return counts_by_day(read_partitions(spark, paths("customer_detail"), detail.customer_detail(sessions).schema))

    before = stored()
    fewer = sessions.where(F.col(DAY) != "2026-03-04")
    report = backfill.backfill_release_marts(spark, fewer, "2026-03-04", end, paths).collect()
    assert {r["row_count"] for r in report if r[DAY] == "2026-03-04"} == {0}
    assert all(r["row_count"] > 0 for r in report if r[DAY] == "2026-03-05")
    assert stored()["2026-03-03"] == before["2026-03-03"]


def test_a_write_without_rows_returns_no_days(spark):
    path = table_paths()("empty")
    made_up = spark.createDataFrame([(1, "2026-03-01"), (2, None), (3, "")], f"x int, {DAY} string")
    assert write_partitions(made_up, path) == ["2026-03-01", None]
    assert read_partitions(spark, path, made_up.schema, [None]).count() == 2
    for nothing in (made_up.where("false"), made_up.where("x > 7"), made_up.where("x > 7").groupBy(DAY).agg(F.sum("x").alias("x"))):
        assert write_partitions(nothing, path) == []
    assert read_partitions(spark, path, made_up.schema, []).count() == 0


def test_stored_table_returns_the_days_written(spark, sf_small):
    log = read_table(spark, sf_small, "release_session_log")
    name = "stored_days_check"
    jobs.store(detail.exposure_detail(log), spark, sf_small, name)
    one_day = detail.exposure_detail(log.where(F.col(DAY) == "2026-03-05"))
    again = jobs.store(one_day, spark, sf_small, name)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, one_day.collect()), key=repr)


def test_late_merge_leaves_base_tables_alone(spark, sf_small):
    before = counts_by_day(jobs.exposure_detail(spark, sf_small))
    path = jobs.table_path(spark, sf_small, "exposure_detail")
    jobs.apply_late_session_rows(spark, sf_small)
    schema = detail.exposure_detail(read_table(spark, sf_small, "release_session_log")).schema
    assert counts_by_day(read_partitions(spark, path, schema)) == before
    merged = read_partitions(spark, jobs.table_path(spark, sf_small, "with_late_rows/exposure_detail"), schema)
    assert merged.count() > sum(before[d] for d in counts_by_day(merged) if d in before)


def test_refreshed_days_are_counted_only_on_request(spark, sf_small, caplog):
    sessions = read_table(spark, sf_small, "release_session_log")
    full, gone = "2026-03-03", "2026-03-04"
    report = backfill.refresh_release_days(spark, sessions.where(F.col(DAY) == full), [full, gone], table_paths())
    for name in backfill.RELEASE_TABLES:
        assert f"no rows for {name} on {gone}" in caplog.text and f"no rows for {name} on {full}" not in caplog.text
    # The counts still depend on the stored tables, so nothing has read them yet.
    assert report.inputFiles()
    counts = {(r["table_name"], r[DAY]): r["row_count"] for r in report.collect()}
    assert {n for (_, d), n in counts.items() if d == gone} == {0} and all(counts[name, full] > 0 for name in backfill.RELEASE_TABLES)


def test_a_rerun_leaves_no_row_of_a_day_that_left_the_log(spark, sf_small):
    sessions = read_table(spark, sf_small, "release_session_log")
    paths = table_paths()
    begin, end, gone = "2026-03-03", "2026-03-06", "2026-03-04"
    backfill.backfill_release_marts(spark, sessions, begin, end, paths)
    before = spark.read.parquet(paths("customer_cube")).where(F.col(DAY) != gone).count()
    report = backfill.backfill_release_marts(spark, sessions.where(F.col(DAY) != gone), begin, end, paths)
    assert {r["row_count"] for r in report.where(F.col(DAY) == gone).collect()} == {0}
    for name in backfill.RELEASE_TABLES:
        whole = spark.read.parquet(paths(name))
        assert whole.where(F.col(DAY) == gone).count() == 0 and whole.count() > 0, name
    assert spark.read.parquet(paths("customer_cube")).count() == before


def test_by_default_days_that_left_the_log_are_emptied(spark, sf_small, tmp_path):
    actions = read_table(spark, sf_small, "user_action_log").where(F.col(DAY) < "2026-03-08")
    source = f"{tmp_path}/user_action_log.parquet"
    actions.write.parquet(source)
    jobs.backfill_user_tiers(spark, str(tmp_path))
    last = actions.agg(F.max(DAY)).first()[0]
    kept = actions.where(F.col(DAY) != last).toPandas()
    spark.createDataFrame(kept, actions.schema).write.mode("overwrite").parquet(source)
    report = {(r["table_name"], r[DAY]): r["row_count"] for r in jobs.backfill_user_tiers(spark, str(tmp_path)).collect()}
    assert report[("user_tiers", last)] == 0
    stored = spark.read.parquet(table_path(spark, str(tmp_path), "user_tiers"))
    assert stored.where(F.col(DAY) == last).count() == 0 and stored.count() > 0


def test_files_of_a_day_do_not_grow_with_the_tasks_that_read_the_log(spark, sf_small):
    sessions = read_table(spark, sf_small, "release_session_log").repartition(8)
    paths = table_paths()
    backfill.backfill_release_marts(spark, sessions, "2026-03-03", "2026-03-05", paths)
    for name in backfill.RELEASE_TABLES:
        for day in ("2026-03-03", "2026-03-04"):
            assert len(glob.glob(f"{paths(name)}/{DAY}={day}/*.parquet")) == 1, (name, day)
