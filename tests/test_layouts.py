"""Input tables as one file, a folder of files, a folder per day and a catalog table give the same rows."""

import pytest
from pyspark.sql import functions as F

from admart import jobs
from admart.sources import read_table


@pytest.fixture(scope="module")
def layouts(spark, sf_small, tmp_path_factory):
    top = tmp_path_factory.mktemp("layouts")
    log = spark.read.parquet(f"{sf_small}/release_session_log.parquet")
    log.repartition(3).write.parquet(f"{top}/files/release_session_log.parquet")
    log.write.partitionBy("bdp_day").parquet(f"{top}/days/release_session_log.parquet")
    return top


def rows(df):
    return sorted(map(str, df.collect()))


def test_batch_reads(spark, sf_small, layouts):
    want = rows(read_table(spark, sf_small, "release_session_log"))
    by_day = read_table(spark, f"{layouts}/days", "release_session_log")
    assert rows(read_table(spark, f"{layouts}/files", "release_session_log")) == want == rows(by_day)
    plan = by_day.where(F.col("bdp_day") == "2026-03-05")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(bdp_day" in plan
    spark.sql("create database if not exists layouts_db")
    read_table(spark, sf_small, "release_session_log").write.mode("overwrite").saveAsTable("layouts_db.release_session_log")
    assert rows(read_table(spark, "layouts_db", "release_session_log")) == want


def test_streams_read_folders(spark, sf_small, layouts):
    want = rows(jobs.stream_exposure_detail(spark, sf_small))
    assert want
    for layout in ("files", "days"):
        assert rows(jobs.stream_exposure_detail(spark, f"{layouts}/{layout}")) == want
