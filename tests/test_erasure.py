"""Erasing people: their sessions leave the stored log and every table made from it."""

from __future__ import annotations

import logging

import pytest
from pyspark.sql import functions as F

from admart import jobs
from admart.model import DAY, SESSION_COLUMNS, SESSION_LOG_SCHEMA
from admart.plans import erasure
from admart.runtime import table_path

PERSON = "11010119900101123x"  # made up for the test


def rows(df):
    return sorted(map(repr, df.select(*SESSION_COLUMNS).collect()))


@pytest.fixture
def folder(spark, tmp_path):
    row = lambda session, status, exts, day: (session, status, "shared", "1", "a", "1", exts, 1772323200000, f"2026-03-0{day}")
    log = [
        row("s1", "01", f'{{"idcard":"{PERSON.upper()}"}}', 1), row("s1", "03", "{}", 2), row("s1", "04", None, 2),
        row("s2", "01", f'["{PERSON}', 3), row(None, "01", f"text {PERSON} text", 1), row(None, "01", None, 1),
        row("s3", "01", '{"idcard":"11010119900101124X"}', 1), row("s3", "03", "{}", 1), row("s3", "03", "{}", 1),
    ]
    spark.createDataFrame(log, SESSION_LOG_SCHEMA).write.parquet(f"{tmp_path}/release_session_log.parquet")
    return str(tmp_path)


def test_sessions_leave_the_log_and_its_tables(spark, folder, caplog):
    jobs.backfill_release_marts(spark, folder)
    everything = rows(jobs.session_log_table_load(spark, folder))
    assert rows(jobs.erase_person_sessions(spark, folder)) == everything
    assert rows(jobs.erase_person_sessions(spark, folder, ["absent"])) == everything
    with caplog.at_level(logging.INFO, logger="admart"):
        left = jobs.erase_person_sessions(spark, folder, [PERSON])
    kept = [r for r in everything if "'s1'" not in r and "'s2'" not in r and PERSON.lower() not in r.lower()]
    assert rows(left) == kept and len(kept) == 4
    assert rows(jobs.erase_person_sessions(spark, folder, [PERSON])) == kept
    # A later session, whose catalog doesn't know the table yet, finds it as it was left.
    spark.sql(f"DROP TABLE {jobs.session_log_table(spark, folder)[0]}")
    assert rows(jobs.erase_person_sessions(spark, folder)) == kept
    assert "erased 2 session rows of 2026-03-01" in caplog.text
    assert PERSON.lower() not in caplog.text.lower()
    detail = spark.read.parquet(table_path(spark, folder, "customer_detail"))
    assert [(str(r[DAY]), r["count"]) for r in detail.groupBy(DAY).count().collect()] == [("2026-03-01", 2)]
    assert detail.where(F.upper("idcard") == PERSON.upper()).count() == 0
    assert spark.read.parquet(table_path(spark, folder, "exposure_detail")).select(DAY).distinct().count() == 1


def test_id_cards_show_in_no_plan(spark, folder):
    marked = erasure.mark_erased(jobs.sessions(spark, folder), erasure.IdCards([PERSON]))
    assert marked.where("erased").count() == 5
    assert PERSON not in marked._jdf.queryExecution().toString() + repr(erasure.IdCards([PERSON]))
    with pytest.raises(ValueError):
        erasure.IdCards(["", PERSON])
