"""Licence notices in documents made up here."""

import pytest

from admart.llm import licences

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "creative-commons",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "Licensed under the Apache License, Version 2.0.": "apache",
    "Released under the MIT License.": "mit",
    "The code is released under the MIT License": "mit",
    "This library is licensed under the GNU Lesser General Public License, version 3": "lgpl",
    "Redistribution and use in source and binary forms are permitted": "bsd",
    "Distributed under the GNU GPL v2": "gpl",
    "Apache-2.0": "apache",
    "BSD-3-Clause": "bsd",
    "MPL-2.0": "mozilla",
    "Use and copying in source and binary forms, with or without modification, are permitted": "bsd",
    "Licensed under the Frobnicate Shared License, version 9": "unknown",
    "Our neighbour needs a fishing licence for the lake": None,
    "She gave me permission to borrow her bicycle": None,
    "My cousin teaches chemistry at MIT and lives in Cambridge": None,
    "An Apache helicopter landed near the village": None,
    "MIT!!": None,
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, f"Some words first.\n{t}\nAnd more text. Nothing here.", "x") for i, t in enumerate(NOTICES)]
    long_text = "word " * 50_000 + ". Released under the MIT License. More"
    rows += [(100, None, "x"), (101, "", "x"), (102, long_text, None), (None, "Released under the MIT License.", "x"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family string")
    return licences.notices(docs).collect()


def test_families(found):
    by_id = {r.doc_id: r.family for r in found}
    assert {t: by_id.get(i) for i, t in enumerate(NOTICES)} == NOTICES


def test_odd_rows(spark, found):
    by_id = {r.doc_id: r for r in found}
    assert 100 not in by_id and 101 not in by_id
    assert by_id[102].family == by_id[None].family == "mit"
    assert [r.paragraph for r in found if r.doc_id == 0] == [1, 1]
    assert all(0 <= r.probability <= 1 and 0 <= r.similarity <= 1 for r in found)
    assert licences.notices(spark.createDataFrame([], "doc_id long, text string")).collect() == []
