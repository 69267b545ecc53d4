"""Sources and sinks: delimited text round trips exactly, declared schemas are enforced, sinks replace only their days."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admart.sources import load_table, read_delimited_text, read_partitions, read_table, write_partitions

FIELDS = ["users", "action", "action_target", "ct"]
SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FIELDS])


def test_delimited_text_round_trip(spark):
    # Invented action rows with the awkward values a landing file can hold.
    rows = [
        ("1001", "01", "item_1", "1772323200000"),
        ("1002", None, "item_2", "1772323200001\r"),
        (" 1003", "", None, "2026-03-01 10:00:00"),
        ("1004", "VIEW", "https://example.invalid/p?q=ü�", None),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    folder = os.path.join(tempfile.mkdtemp(prefix="admart-text-"), "actions")
    line = F.concat_ws("\x01", *[F.coalesce(F.col(c), F.lit("\\N")) for c in FIELDS])
    df.select(line.alias("value")).write.option("lineSep", "\n").text(folder)
    back = read_delimited_text(spark, folder, SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_short_and_long_lines(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="admart-text-"), "lines")
    spark.createDataFrame([("a\x01b",), ("a\x01b\x01c\x01d\x01e",), ("",)], "value string").write.text(folder)
    got = sorted(map(tuple, read_delimited_text(spark, folder, SCHEMA).collect()), key=repr)
    assert got == sorted([("a", "b", None, None), ("a", "b", "c", "d"), ("", None, None, None)], key=repr)


def test_declared_schema_is_enforced(spark):
    folder = tempfile.mkdtemp(prefix="admart-schema-")
    spark.createDataFrame([("1", "01", "x", 5, "2026-03-01")], "users string, action string, action_target string, ct bigint, bdp_day string") \
        .write.parquet(os.path.join(folder, "user_action_log.parquet"))
    with pytest.raises(ValueError, match="ct"):
        read_table(spark, folder, "user_action_log")
    spark.createDataFrame([("1", "01", "2026-03-01")], "users string, action string, bdp_day string") \
        .write.parquet(os.path.join(folder, "release_stages.parquet"))
    with pytest.raises(ValueError, match="missing column"):
        read_table(spark, folder, "release_stages")


def test_sink_replaces_only_its_days(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="admart-sink-"), "t")
    schema = "k string, v long, bdp_day string"
    write_partitions(spark.createDataFrame([("a", 1, "2026-03-01"), ("b", 2, "2026-03-02")], schema), path)
    write_partitions(spark.createDataFrame([("c", 3, "2026-03-02")], schema), path)
    got = sorted(map(tuple, read_partitions(spark, path, spark.createDataFrame([], schema).schema).collect()))
    assert got == [("a", 1, "2026-03-01"), ("c", 3, "2026-03-02")]


def test_catalog_insert_replaces_only_its_days_and_aligns_by_name(spark):
    table = "admart_sink_check"
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} (k string, v bigint, bdp_day string) USING parquet PARTITIONED BY (bdp_day)")
    try:
        schema = "k string, v long, bdp_day string"
        load_table(spark.createDataFrame([("a", 1, "2026-03-01"), ("b", 2, "2026-03-02")], schema), table)
        # Columns in another order still land by name; only 2026-03-02 is replaced.
        load_table(spark.createDataFrame([("2026-03-02", 3, "c")], "bdp_day string, v long, k string"), table)
        got = sorted(map(tuple, spark.table(table).select("k", "v", "bdp_day").collect()))
        assert got == [("a", 1, "2026-03-01"), ("c", 3, "2026-03-02")]
        # The session setting is restored after each insert.
        assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
