"""Whole-row identity for deduplication and presence checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's values, a compact key for exact row identity with null equal to null.

    The values are rendered as a JSON object of the fixed columns, in which a
    null field is left out, so two rows share a digest exactly when they are
    equal in every column, null equal to null and a null distinct from any
    text (up to a SHA-256 collision). Comparing or deduplicating 32-byte
    digests instead of whole rows keeps shuffles and state small when rows
    carry payloads of several kilobytes.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def text_row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row of texts and numbers in 32 bytes, telling rows apart as ``row_digest`` does.

    Every value is written as text behind its length and a null as a dash, so
    nothing needs escaping and long payloads cost little more than the hash.
    """
    values = [F.col(c).cast("string") for c in columns]
    text = F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values])
    # Never null, so a join on it has no nulls to filter out first, which would compute every digest twice.
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b""))
