"""Customer detail for partners: people and devices as keyed tokens, other personal detail coarsened or left out."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.functions import age_band
from admart.model import DAY


class Secret:
    """A secret text that shows in no printed form, so that plans, logs and error messages don't hold it."""

    def __init__(self, text: str):
        if not text:
            raise ValueError("the secret must not be empty")
        self._key = text.encode("utf-8")

    def __repr__(self) -> str:
        return "Secret(...)"

    def token(self, value: str | None) -> str | None:
        """HMAC-SHA256 of a text as 64 hexadecimal digits; null for null."""
        return None if value is None else hmac.new(self._key, value.encode("utf-8"), hashlib.sha256).hexdigest()


def token(value: str | Column, secret: Secret) -> Column:
    """The token of each text of a column.

    A built-in expression would carry the secret into the query plan and from
    there into event logs; the function that Spark ships to its tasks does not
    show there.
    """

    @F.pandas_udf("string")
    def keyed_token(texts: pd.Series) -> pd.Series:
        return texts.map(secret.token, na_action="ignore")

    return keyed_token(value)


def shareable_customer_detail(customers: DataFrame, secret: Secret) -> DataFrame:
    """Customer detail rows without session, exact age, place, time and payload, and with tokens for device and id card.

    Tokens are the same in every run with the same secret and can't be traced
    back or guessed without it.
    """
    return customers.select(
        token("device_num", secret).alias("device_token"), token("idcard", secret).alias("idcard_token"),
        "device_type", "sources", "channels", age_band("age").alias("age_range"), "gender", "area_code",
        "model_code", "model_version", "aid", "matter_id", DAY,
    )
