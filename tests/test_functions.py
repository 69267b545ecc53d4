"""Column functions on hand-picked edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from admart.functions import (
    action_weight,
    age_band,
    age_by_days,
    age_by_year,
    gender_code,
    gender_label,
    idcard_class,
    is_json_object,
    payload_field,
    payload_state,
    rounded_rate,
    tier_of,
)


def one_column(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


# Made-up id cards: area 110101, birth 1990-03-07, sequence 123 (odd: male), check digit 4.
CARDS = [
    "110101199003071234",   # well formed
    "11010119900307124X",   # even sequence digit, X check character
    "11010119900307124x",   # lower-case x
    " 110101199003071234",  # leading space
    "A110101199003071234",  # leading letter
    "110101900307123",      # 15-digit legacy number
    "110101199002301234",   # 30 February
    "",
    None,
    "no card here",
]


def test_age_by_year(spark):
    got = one_column(spark, CARDS, age_by_year(F.col("v"), "2026-03-05"))
    # The legacy 15-digit number has no four-digit year in place, so its "age" is out of every band.
    assert got == [36, 36, 36, 36, 36, 2026 - 9003, 36, None, None, None]


def test_age_by_days(spark):
    # 2026-03-05 is two days before the 36th birthday; 365-day years make that 36 already.
    got = one_column(spark, CARDS, age_by_days(F.col("v"), "2026-03-05"))
    assert got[:2] == [36, 36]
    assert got[3] is None  # the leading space shifts the date out of characters 7-14
    assert got[6] is None  # 30 February is not a date
    assert got[7:] == [None, None, None]


def test_gender(spark):
    assert one_column(spark, CARDS, gender_code(F.col("v"))) == [1, 0, 0, 1, 1, None, 1, None, None, None]
    # The label reads character 17 as it stands, so a leading character shifts it.
    assert one_column(spark, CARDS, gender_label(F.col("v"))) == ["男", "女", "女", "女", "女", None, "男", None, None, None]


def test_idcard_class(spark):
    got = one_column(spark, CARDS, idcard_class(F.col("v")))
    assert got == ["id18", "id18", "other", "other", "other", "id15", "bad_date", "other", "absent", "other"]


def test_age_band(spark):
    ages = [None, -3, 0, 1, 17, 18, 25, 26, 35, 36, 45, 46, 100, 101]
    got = one_column(spark, ages, age_band(F.col("v")), "v int")
    assert got == ["", "", "", "1", "1", "2", "2", "3", "3", "4", "4", "5", "5", ""]


PAYLOADS = [
    '{"idcard":"a","idcard":"b"}',       # repeated key: first value
    '{ "longitude" : 116.25 }',          # number kept as its text
    '[{"idcard":"z"}]',                  # array, not an object
    '{"idcard":"truncated',              # invalid
    'null',
    None,
    '{}',
]


def test_payload_field(spark):
    assert one_column(spark, PAYLOADS, payload_field("idcard", F.col("v"))) == ["a", None, None, None, None, None, None]
    assert one_column(spark, PAYLOADS, payload_field("longitude", F.col("v")))[1] == "116.25"


def test_payload_state(spark):
    got = one_column(spark, PAYLOADS, payload_state(F.col("v")))
    assert got == [None, None, "not_object", "invalid", "not_object", "null", None]


def test_payload_is_one_json_object_and_nothing_else(spark):
    # Made-up payloads with text after the object or single quotes, then sound ones that look alike.
    bad = ['{"aid":1} x', '{"aid":1}] x', '{"aid":1}} x', '{"aid":1},{"aid":2}', '{"aid":1} {"aid":2}', '{"aid":1},', "{'aid':1}", "{\"a\":'b'}"]
    good = [' {"aid":1} ', '{"aid":"it\'s"}', '{"a\'":"\\"\'", "aid":1}', '{"aid":"] } x"}']
    assert one_column(spark, bad, payload_state(F.col("v"))) == ["invalid"] * len(bad)
    assert one_column(spark, good, payload_state(F.col("v"))) == [None] * len(good)
    assert one_column(spark, good, payload_field("aid", F.col("v"))) == ["1", "it's", "1", "] } x"]


def test_payload_number_text(spark):
    assert one_column(spark, ['{"longitude":109.489620}'], payload_field("longitude", F.col("v"))) == ["109.48962"]


def test_rounded_rate(spark):
    df = spark.createDataFrame([(323, 80), (1, 3), (2, 3), (5, 0), (5, None), (0, 7), (1, 2000)], "a long, b long")
    got = [r[0] for r in df.select(rounded_rate("a", "b")).collect()]
    assert got == [4.038, 0.333, 0.667, None, None, 0.0, 0.001]


def test_tier_boundaries(spark):
    scores = [0, 999, 1000, 2999, 3000, 9999, 10000, 250000]
    got = one_column(spark, scores, tier_of(F.col("v")), "v long")
    assert got == ["普通", "普通", "银牌", "银牌", "金牌", "金牌", "钻石", "钻石"]


@pytest.mark.parametrize("code,weight", [("01", 1), ("02", 2), ("03", 2), ("04", 3), ("05", 5), ("99", 0), (" 02", 0), ("1", 0), ("", 0), (None, 0)])
def test_action_weight(spark, code, weight):
    assert one_column(spark, [code], action_weight(F.col("v"))) == [weight]


def test_plain_objects_are_recognised_like_parsed_ones(spark):
    # Made-up payloads on both sides of the pattern for plain objects.
    plain = ["{}", " { } ", '{"a":"","b":-1.5e+3,"c":null}', '{"a":"\\\\\\"\\u00e9"}\n', '{"k":"' + "x\\n" * 20000 + '"}']
    nested = ['{"a":{"b":[1,{}]}}', '{"a":[]}']
    broken = ['{"a":01}', '{"a":"\\x"}', '{"a":1,}', '{"a":1', '{"a" "b"}', "{}{}", '{"a":tru}', "[]", '"a"', ""]
    assert one_column(spark, plain + nested, is_json_object(F.col("v"))) == [True] * 7
    assert one_column(spark, broken, is_json_object(F.col("v"))) == [False] * len(broken)
