"""Schema-on-read access to the JSON payload ``exts``.

A field is the value of a top-level key when the payload parses as a JSON
object; a key written twice gives its first value and a JSON number gives its
shortest decimal text (``109.489620`` gives ``109.48962``). Anything else
(null, truncated text, a top-level array or scalar) gives null, and never
fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admart.model import PAYLOAD_KEYS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


_TEXT = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_FIELD = rf"[ \t\r\n]*+{_TEXT}[ \t\r\n]*+:[ \t\r\n]*+(?:{_TEXT}|{_NUMBER}|true|false|null)[ \t\r\n]*+"
#: A JSON object whose values are texts, numbers, truth values or null: nearly every payload.
_FLAT_OBJECT = rf"^[ \t\r\n]*+\{{(?:{_FIELD}(?:,{_FIELD})*+|[ \t\r\n]*+)\}}[ \t\r\n]*+\z"


def _is_json(e: Column) -> Column:
    """Whether the whole text is one JSON value.

    Spark's parser stops after the first value and takes single quotes. Text
    after that value shows when the text is wrapped in an array and in an
    object, and single quotes remain when double-quoted strings are cut out.
    """
    one_item = F.json_array_length(F.concat(F.lit("["), e, F.lit("]"))) == 1
    one_field = F.json_object_keys(F.concat(F.lit('{"k":'), e, F.lit("}"))).isNotNull()
    unquoted = F.regexp_replace(e, r'"(?:[^"\\]|\\.)*+"', "")
    return one_item & one_field & (~e.contains("'") | ~unquoted.contains("'"))


def is_json_object(exts: str | Column = "exts") -> Column:
    """True when the text is a JSON object and nothing else, false otherwise (null included).

    One pattern recognises plain objects; only other texts are parsed to tell.
    """
    e = _col(exts)
    return F.coalesce(e.rlike(_FLAT_OBJECT) | (F.json_object_keys(e).isNotNull() & _is_json(e)), F.lit(False))


def payload_field(key: str, exts: str | Column = "exts") -> Column:
    """The text of one top-level key of a JSON-object payload, else null."""
    e = _col(exts)
    return F.when(is_json_object(e), F.get_json_object(e, f"$.{key}"))


def payload_fields(exts: str | Column = "exts", keys: list[str] | None = None) -> list[Column]:
    """One aliased column per payload key, in the order given."""
    return [payload_field(k, exts).alias(k) for k in (keys or PAYLOAD_KEYS)]


def payload_state(exts: str | Column = "exts") -> Column:
    """Why a payload is unreadable: 'null', 'not_object', 'invalid', or null when it is an object."""
    e = _col(exts)
    return (
        F.when(e.isNull(), F.lit("null"))
        .when(is_json_object(e), F.lit(None).cast("string"))
        .when(_is_json(e), F.lit("not_object"))
        .otherwise(F.lit("invalid"))
    )
