"""Loading the session log into a named table: write modes, days, refused input, and tables met again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from admart import jobs
from admart.model import DAY, SESSION_COLUMNS
from admart.sources import load_table, read_table


@pytest.fixture
def table(spark):
    name = "session_log_load_check"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    yield name
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def rows(df):
    return sorted(map(repr, df.select(*SESSION_COLUMNS).collect()))


def test_modes(spark, odd_dir, table):
    log = rows(read_table(spark, odd_dir, "release_session_log"))
    assert rows(jobs.session_log_table_load(spark, odd_dir, table)) == log
    assert rows(jobs.session_log_table_load(spark, odd_dir, table)) == log
    assert rows(jobs.session_log_table_load(spark, odd_dir, table, "append")) == sorted(log * 2)
    with pytest.raises(ValueError, match="mode"):
        jobs.session_log_table_load(spark, odd_dir, table, "replace")
    assert rows(spark.table(table)) == sorted(log * 2)
    assert spark.table(table).schema[DAY].dataType.simpleString() == "string"


def test_an_unknown_mode_creates_nothing(spark, odd_dir, table):
    with pytest.raises(ValueError, match="mode"):
        jobs.session_log_table_load(spark, odd_dir, table, "ignore")
    assert not spark.catalog.tableExists(table)


def test_overwrite_keeps_other_days_and_reads_skip_them(spark, sf_small, table):
    log = read_table(spark, sf_small, "release_session_log")
    load_table(log, table)
    day = log.agg(F.max(DAY)).first()[0]
    load_table(log.where(F.col(DAY) == day).limit(3).select(*reversed(SESSION_COLUMNS)), table)
    assert spark.table(table).where(F.col(DAY) == day).count() == 3
    assert rows(spark.table(table).where(F.col(DAY) != day)) == rows(log.where(F.col(DAY) != day))
    one_day = spark.table(table).where(F.col(DAY) == day)
    assert len(one_day.inputFiles()) < len(spark.table(table).inputFiles())
    assert all(f"{DAY}={day}" in f for f in one_day.select(F.input_file_name()).distinct().toPandas().iloc[:, 0])


def test_wrong_columns_and_tables_are_refused(spark, sf_small, table):
    log = read_table(spark, sf_small, "release_session_log").limit(5)
    load_table(log, table)
    with pytest.raises(ValueError, match="missing column ct"):
        load_table(log.drop("ct"), table)
    with pytest.raises(ValueError, match="ct is string"):
        load_table(log.withColumn("ct", F.col("ct").cast("string")), table)
    spark.sql(f"DROP TABLE {table}")
    log.write.saveAsTable(table)
    with pytest.raises(ValueError, match="not partitioned"):
        load_table(log, table)


def test_a_new_session_finds_the_days_already_stored(spark, sf_small, table, tmp_path):
    log = read_table(spark, sf_small, "release_session_log").where(F.col(DAY) < "2026-03-05")
    load_table(log, table, location=str(tmp_path / "it's here"))
    # Dropping an external table leaves its files, as when a session's own catalog ends.
    spark.sql(f"DROP TABLE {table}")
    later = read_table(spark, sf_small, "release_session_log").where(F.col(DAY) == "2026-03-05")
    assert rows(load_table(later, table, location=str(tmp_path / "it's here"))) == rows(log.union(later))
