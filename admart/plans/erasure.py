"""Erasing people from the session log, found by their id cards."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class IdCards:
    """Id cards to look for; they show in no printed form, so plans, logs and error messages don't hold them."""

    def __init__(self, idcards: list[str]):
        if not all(idcards):
            raise ValueError("an id card to erase must not be empty")
        self._found = re.compile("|".join(map(re.escape, idcards)), re.IGNORECASE).search if idcards else lambda text: None

    def __repr__(self) -> str:
        return "IdCards(...)"

    def inside(self, text: str | None) -> bool:
        return text is not None and self._found(text) is not None


def mentions(text: str | Column, idcards: IdCards) -> Column:
    """Whether a text holds any of the id cards, in upper or lower case, whether or not it is readable JSON."""

    @F.pandas_udf("boolean")
    def mentions_person(texts: pd.Series) -> pd.Series:
        return texts.map(idcards.inside).astype(bool)

    return mentions_person(text)


def mark_erased(sessions: DataFrame, idcards: IdCards) -> DataFrame:
    """Session rows with ``erased``: true for rows that mention a person and for all rows of the same sessions.

    Other sessions of the same device stay, because devices are shared.
    """
    marked = sessions.withColumn("_mentions", mentions("exts", idcards))
    found = marked.where("_mentions and release_session is not null").select("release_session").distinct().withColumn("_found", F.lit(True))
    joined = marked.join(found, "release_session", "left")
    return joined.select(*sessions.columns, (F.col("_mentions") | F.coalesce("_found", F.lit(False))).alias("erased"))
