"""Column expressions: payload parsing, id-card attributes, scores, tiers and rates.

Every function returns a native Spark ``Column`` so that it runs inside
whole-stage code generation; none of them is a Python UDF.
"""

from admart.functions.identity import (
    age_band,
    age_by_days,
    age_by_year,
    gender_code,
    gender_label,
    idcard_class,
    register_age_band,
)
from admart.functions.rows import row_digest, text_row_digest
from admart.functions.payload import is_json_object, payload_field, payload_fields, payload_state
from admart.functions.scoring import action_weight, rounded_rate, tier_of

__all__ = [
    "action_weight",
    "age_band",
    "age_by_days",
    "age_by_year",
    "gender_code",
    "gender_label",
    "idcard_class",
    "is_json_object",
    "payload_field",
    "payload_fields",
    "payload_state",
    "register_age_band",
    "rounded_rate",
    "row_digest",
    "text_row_digest",
    "tier_of",
]
