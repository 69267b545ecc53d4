"""Late batches of session rows: what is new, and merging it into the log without repeats.

Rows compare on all nine log columns with null equal to null, through a
SHA-256 digest of the row, so the comparison shuffles 32-byte digests of
the log rather than whole rows with their payloads. The log is restricted
to the batch's days before comparing, so the work is bounded by the days a
batch touches rather than by the whole log. Of its digests only those that
the batch holds too are kept, so a small batch is sent to the log and the
log is not shuffled at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.functions import rounded_rate, text_row_digest
from admart.model import CHANNEL_KEY, DAY, SESSION_COLUMNS, STAGE_EXPOSURE, STAGE_TARGET
from admart.operators import filter_stage

DIGEST = "_row_digest"


def log_digests_on_batch_days(log: DataFrame, batch: DataFrame) -> DataFrame:
    """Row digests of the log rows on the days present in the batch.

    The day list is bounded by the calendar however large the batch is, so it
    is always sent to the log; otherwise the log would be shuffled by day. A
    Parquet log partitioned by day is also pruned to those days by dynamic
    partition pruning.
    """
    days = F.broadcast(batch.select(DAY).distinct())
    return log.join(days, DAY, "left_semi").select(text_row_digest(SESSION_COLUMNS).alias(DIGEST))


def mark_present(log: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows with their digest and ``present``: true when some log row equals the row in all nine columns."""
    rows = batch.withColumn(DIGEST, text_row_digest(SESSION_COLUMNS))
    known = log_digests_on_batch_days(log, batch).join(rows.select(DIGEST), DIGEST, "left_semi").distinct().withColumn("_present", F.lit(True))
    joined = rows.join(known, DIGEST, "left")
    return joined.select(*batch.columns, DIGEST, F.coalesce(F.col("_present"), F.lit(False)).alias("present"))


def new_late_rows(log: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct batch rows (nine log columns) that are not already in the log."""
    marked = mark_present(log, batch)
    return marked.where(~F.col("present")).dropDuplicates([DIGEST]).select(*SESSION_COLUMNS)


def late_batch_summary(log: DataFrame, batch: DataFrame) -> DataFrame:
    """Per batch day: batch rows, rows already in the log, distinct new rows and the load-time span."""
    marked = mark_present(log, batch)
    return marked.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count(F.when(F.col("present"), 1)).alias("present_rows"),
        F.count_distinct(F.when(~F.col("present"), F.col(DIGEST))).alias("new_distinct"),
        F.min("load_ts").alias("first_load"),
        F.max("load_ts").alias("last_load"),
    ).select(DAY, "batch_rows", "present_rows", "new_distinct", "first_load", "last_load")


def merge_late_rows(log: DataFrame, batch: DataFrame) -> DataFrame:
    """The log with each distinct new batch row added once; existing rows unchanged."""
    return log.select(*SESSION_COLUMNS).unionByName(new_late_rows(log, batch))


def channel_restatement(log: DataFrame, batch: DataFrame) -> DataFrame:
    """Published channel figures that a late batch changes, before and after it is merged.

    Only the days and channel keys of rows that are new to the log are
    computed, both versions in one aggregation: a device that only new rows
    show counts in the later version alone. ``users`` are target-customer
    devices, ``exposed`` devices shown an ad, ``rate`` their ratio as in the
    channel exposure rates (null without exposures or customers, or where a
    key value is null).
    """
    keys = [DAY, *CHANNEL_KEY]
    columns = [*keys, "release_status", "device_num"]
    added = filter_stage(new_late_rows(log, batch), STAGE_TARGET, STAGE_EXPOSURE).select(*columns)
    touched = added.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    published = filter_stage(log, STAGE_TARGET, STAGE_EXPOSURE).select(*columns)
    published = published.join(touched, [published[k].eqNullSafe(touched[f"_{k}"]) for k in keys], "left_semi")
    rows = published.withColumn("new", F.lit(1)).unionByName(added.withColumn("new", F.lit(2)))
    devices = rows.groupBy(*columns).agg(F.min("new").alias("since"))

    def figures(version: int, name: str) -> list:
        """Devices of both stages up to a version, and whether it has exposures at all."""
        known = F.col("since") <= version
        count = lambda stage: F.count(F.when(known & (F.col("release_status") == stage), F.col("device_num")))
        shown = F.max(F.when(known & (F.col("release_status") == STAGE_EXPOSURE), F.lit(True)))
        return [count(STAGE_TARGET).alias(f"users_{name}"), count(STAGE_EXPOSURE).alias(f"exposed_{name}"), shown.alias(f"shown_{name}")]

    both = devices.groupBy(*keys).agg(*figures(1, "before"), *figures(2, "after"))
    complete = F.concat(*CHANNEL_KEY).isNotNull()
    rate = lambda name: F.when(F.col(f"shown_{name}") & complete, rounded_rate(f"exposed_{name}", f"users_{name}")).alias(f"rate_{name}")
    pairs = [(f"{f}_before", f"{f}_after") for f in ("users", "exposed", "rate")]
    changed = reduce(lambda a, b: a | b, [~F.col(b).eqNullSafe(F.col(a)) for b, a in pairs])
    return both.select("*", rate("before"), rate("after")).where(changed).select(*keys, *[c for pair in pairs for c in pair])
