"""Each warehouse job gives the same rows as its DuckDB reference statement."""

from __future__ import annotations

import pytest

from admart import jobs
from admart.plans import reference_sql
from tests.compare import assert_same_rows, duckdb_rows

CHECKED = reference_sql.names()


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_job_matches_reference(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result = getattr(jobs, name)(spark, data_dir)
    expected = duckdb_rows(data_dir, reference_sql.load(name))
    assert_same_rows(result, expected)
