"""Detail layer: target-customer rows, exposure rows, and exposures enriched with their customer.

These are the warehouse's detail tables. Each is a plain filter and
projection over the session log except the enriched exposures, which join the
two fact sides on day and session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.functions import (
    age_by_days,
    age_by_year,
    gender_code,
    gender_label,
    is_json_object,
)
from admart.model import DAY, PAYLOAD_KEYS, STAGE_EXPOSURE, STAGE_TARGET
from admart.operators import filter_stage

CUSTOMER_DETAIL_COLUMNS = [
    "release_session", "release_status", "device_num", "device_type", "sources", "channels",
    "idcard", "age", "gender", "area_code", "longitude", "latitude", "matter_id",
    "model_code", "model_version", "aid", "ct", DAY,
]
EXPOSURE_DETAIL_COLUMNS = [
    "release_session", "release_status", "device_num", "device_type", "sources", "channels", "ct", DAY,
]


def with_payload(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add the payload fields as columns; each payload is checked once and all its fields are read together.

    Only a payload that repeats a key is read field by field, since there the first value counts.
    """
    keys = keys or PAYLOAD_KEYS
    checked = df.withColumn("_payload", F.when(is_json_object("exts"), F.col("exts")))
    names = F.json_object_keys("_payload")
    read = checked.select(
        *df.columns, "_payload", (F.size(names) > F.size(F.array_distinct(names))).alias("_repeats"),
        F.json_tuple("_payload", *keys).alias(*[f"_{k}" for k in keys]),
    )
    first = [F.when(F.col("_repeats"), F.get_json_object("_payload", f"$.{k}")).otherwise(F.col(f"_{k}")).alias(k) for k in keys]
    return read.select(*df.columns, *first)


def customer_detail(
    sessions: DataFrame,
    as_of: str | None = None,
    age_method: str = "year",
    gender_style: str = "code",
) -> DataFrame:
    """Target-customer rows (stage '01') with payload fields, age and gender.

    The stage filter runs before the payload is parsed, so only target rows
    pay for JSON parsing. ``age_method`` is 'year' (calendar-year age) or
    'days' (whole 365-day years); ``gender_style`` is 'code' (1/0) or 'label'
    (男/女). ``as_of`` fixes the reference date; by default each row's own
    day, so reruns give the same ages.
    """
    if age_method not in ("year", "days"):
        raise ValueError(f"age_method must be 'year' or 'days', got {age_method!r}")
    if gender_style not in ("code", "label"):
        raise ValueError(f"gender_style must be 'code' or 'label', got {gender_style!r}")
    rows = with_payload(filter_stage(sessions, STAGE_TARGET))
    age = age_by_year("idcard", as_of) if age_method == "year" else age_by_days("idcard", as_of)
    gender = gender_code("idcard") if gender_style == "code" else gender_label("idcard")
    return rows.select(
        *[
            age.alias("age") if c == "age" else gender.alias("gender") if c == "gender" else F.col(c)
            for c in CUSTOMER_DETAIL_COLUMNS
        ]
    )


def exposure_detail(sessions: DataFrame) -> DataFrame:
    """Exposure rows (stage '03') without the payload."""
    return filter_stage(sessions, STAGE_EXPOSURE).select(*EXPOSURE_DETAIL_COLUMNS)


def exposure_enriched(sessions: DataFrame, as_of: str | None = None) -> DataFrame:
    """Exposures joined to the target-customer rows of the same day and session.

    One row per (exposure, customer) pair: repeated rows multiply pairs and
    exposures without a customer row that day are dropped. Device, channel,
    status and time come from the exposure; payload fields, elapsed-day age
    and gender label from the customer. Both sides are facts, so the join is
    left to Spark (sort-merge, with adaptive skew splitting), never forced to
    broadcast; each side is pruned to the columns it contributes first.
    """
    exposures = exposure_detail(sessions).where(F.col("release_session").isNotNull())
    customers = (
        with_payload(filter_stage(sessions, STAGE_TARGET).where(F.col("release_session").isNotNull()))
        .select(
            DAY,
            "release_session",
            "idcard",
            age_by_days("idcard", as_of).alias("age"),
            gender_label("idcard").alias("gender"),
            "area_code", "longitude", "latitude", "matter_id", "model_code", "model_version", "aid",
        )
    )
    joined = exposures.join(customers, [DAY, "release_session"], "inner")
    return joined.select(*CUSTOMER_DETAIL_COLUMNS)


def exposure_enriched_from_detail(exposures: DataFrame, customers: DataFrame, as_of: str | None = None) -> DataFrame:
    """``exposure_enriched`` built from the stored exposure and customer detail tables.

    Equal to ``exposure_enriched`` over the log those tables came from: the
    customer detail already holds the payload fields and the id card, so
    the log is not scanned again and no payload is parsed again; only the
    elapsed-day age and the gender label are derived from the id card.
    """
    e = filter_stage(exposures, STAGE_EXPOSURE).where(F.col("release_session").isNotNull()).select(*EXPOSURE_DETAIL_COLUMNS)
    c = filter_stage(customers, STAGE_TARGET).where(F.col("release_session").isNotNull()).select(
        DAY,
        "release_session",
        "idcard",
        age_by_days("idcard", as_of).alias("age"),
        gender_label("idcard").alias("gender"),
        "area_code", "longitude", "latitude", "matter_id", "model_code", "model_version", "aid",
    )
    return e.join(c, [DAY, "release_session"], "inner").select(*CUSTOMER_DETAIL_COLUMNS)
