"""Shared customer detail: tokens stand for ids one to one, and the secret shows nowhere."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from admart import jobs
from admart.plans import detail
from admart.plans.sharing import Secret
from admart.sources import read_table

SECRET = "made-up secret of this test"


def test_tokens_stand_for_ids(spark, odd_dir):
    customers = detail.customer_detail(read_table(spark, odd_dir, "release_session_log"))
    shared = jobs.shareable_customer_detail(spark, odd_dir, SECRET)
    key = lambda text: None if text is None else hmac.new(SECRET.encode(), text.encode(), hashlib.sha256).hexdigest()
    count = lambda rows: sorted(map(repr, rows))
    wanted = [(key(r.device_num), key(r.idcard), r.sources, r.aid, r.bdp_day) for r in customers.collect()]
    assert count(tuple(r) for r in shared.select("device_token", "idcard_token", "sources", "aid", "bdp_day").collect()) == count(wanted)
    assert not {"release_session", "age", "longitude", "latitude", "ct", "exts", "device_num", "idcard"} & set(shared.columns)


def test_tokens_depend_on_the_secret(spark, sf_small):
    tokens = lambda secret: {r[0] for r in jobs.shareable_customer_detail(spark, sf_small, secret).select("device_token").distinct().collect() if r[0]}
    own = tokens(SECRET)
    assert own == tokens(SECRET) and not own & tokens("another made-up secret") and not own & tokens(None)


def test_the_secret_shows_in_no_plan(spark, sf_small):
    shared = jobs.shareable_customer_detail(spark, sf_small, SECRET).where(F.col("idcard_token").isNotNull())
    shared.count()
    shown = shared._jdf.queryExecution().toString() + shared._jdf.queryExecution().logical().toJSON() + repr(Secret(SECRET))
    padded = bytes(b ^ 0x36 for b in SECRET.encode())
    for form in (SECRET, SECRET.encode().hex(), padded.hex(), padded.decode("latin-1")):
        assert form not in shown
    with pytest.raises(ValueError):
        Secret("")
