"""Merging a late batch: only new distinct rows are added, a second application adds nothing."""

from __future__ import annotations

from admart.functions import text_row_digest
from admart.model import SESSION_COLUMNS
from admart.plans import late
from admart.sources import read_table


def rows_of(df):
    return sorted(map(tuple, df.select(*SESSION_COLUMNS).collect()), key=repr)


def test_merge_is_idempotent_and_keeps_the_log(spark, odd_dir):
    log = read_table(spark, odd_dir, "release_session_log")
    batch = read_table(spark, odd_dir, "release_session_late")
    once = late.merge_late_rows(log, batch)
    twice = late.merge_late_rows(once, batch)
    assert rows_of(once) == rows_of(twice)
    added = late.new_late_rows(log, batch)
    assert once.count() == log.count() + added.count()
    assert added.count() == added.distinct().count()
    # Every added row is absent from the log (null equal to null).
    assert late.new_late_rows(log, added).count() == added.count()
    assert late.new_late_rows(once, added).count() == 0


def test_made_up_batch(spark):
    # Invented rows: one resent row, one new row sent twice, one new row with nulls.
    schema = "release_session string, release_status string, device_num string, device_type string, sources string, channels string, exts string, ct bigint, bdp_day string"
    log = spark.createDataFrame([("s1", "01", "d1", "1", "a", "101", None, 1, "2026-03-01"), ("s1", "03", None, "1", "a", "101", "{}", 2, "2026-03-01")], schema)
    batch = spark.createDataFrame(
        [("s1", "03", None, "1", "a", "101", "{}", 2, "2026-03-01"),
         ("s1", "04", "d1", "1", "a", "101", "{}", 3, "2026-03-01"),
         ("s1", "04", "d1", "1", "a", "101", "{}", 3, "2026-03-01"),
         ("s2", "05", None, None, None, None, None, None, "2026-03-02")],
        schema,
    )
    added = sorted(map(tuple, late.new_late_rows(log, batch).collect()), key=repr)
    assert added == sorted([("s1", "04", "d1", "1", "a", "101", "{}", 3, "2026-03-01"),
                            ("s2", "05", None, None, None, None, None, None, "2026-03-02")], key=repr)


def test_only_digests_of_the_batch_are_kept_from_the_log(spark, sf_small):
    log = read_table(spark, sf_small, "release_session_log")
    batch = read_table(spark, sf_small, "release_session_late")
    plan = late.new_late_rows(log, batch)._jdf.queryExecution().optimizedPlan().toString()
    assert any("Join LeftSemi" in line and late.DIGEST in line for line in plan.splitlines())


def test_the_log_is_not_shuffled_to_find_the_days_of_a_batch(spark, sf_small):
    log = read_table(spark, sf_small, "release_session_log")
    batch = read_table(spark, sf_small, "release_session_late")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # As for a batch too large to be sent whole.
    try:
        plan = late.log_digests_on_batch_days(log, batch)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_digests_tell_nulls_and_shifted_texts_apart(spark):
    # Texts made up for the test; no two rows are equal.
    rows = [("ab", "c", 1), ("a", "bc", 1), ("", "abc", 1), (None, "abc", 1), ("-", "abc", 1), ("abc", None, 1), ("1:a", "b", 1), ("a", "1:b", 1), ("a", "bc", None), (None, None, None)]
    digests = spark.createDataFrame(rows, "x string, y string, n bigint").select(text_row_digest(["x", "y", "n"]).alias("d")).collect()
    assert len({bytes(r.d) for r in digests}) == len(rows) and {len(r.d) for r in digests} == {32}
