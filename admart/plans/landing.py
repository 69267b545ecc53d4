"""Parsing raw action-log landing lines into typed rows, with a quarantine for bad lines.

A landing line holds the fields users, action, action_target and ct separated
by the \\x01 character; ``\\N`` stands for null. The load day is written in the
file path as ``bdp_day=yyyy-MM-dd``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.model import DAY

FIELD_SEPARATOR = "\x01"
NULL_TOKEN = "\\N"
ACTION_FIELDS = ["users", "action", "action_target", "ct"]


def split_lines(lines: DataFrame) -> DataFrame:
    """Lines with their fields, field count and the day from the file path."""
    return lines.select(
        "file_name",
        "line_no",
        "line",
        F.split(F.col("line"), FIELD_SEPARATOR, -1).alias("fields"),
        F.nullif(F.regexp_extract("file_name", r"bdp_day=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), F.lit("")).alias(DAY),
    ).withColumn("field_count", F.size("fields"))


def typed_actions(lines: DataFrame) -> DataFrame:
    """One typed action row per line with exactly four fields; ``\\N`` fields become null."""
    parts = split_lines(lines).where(F.col("field_count") == len(ACTION_FIELDS))

    def field(i):
        v = F.col("fields").getItem(i)
        return F.when(v != F.lit(NULL_TOKEN), v)

    return parts.select(
        "file_name", "line_no", *[field(i).alias(n) for i, n in enumerate(ACTION_FIELDS)], DAY
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Every line that does not split into exactly four fields, with its field count."""
    return (
        split_lines(lines)
        .where(F.col("field_count") != len(ACTION_FIELDS))
        .select("file_name", "line_no", "line", F.col("field_count").cast("int").alias("field_count"), DAY)
    )
