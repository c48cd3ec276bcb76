"""Every job with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from barcast.plans import file_jobs, jobs
from barcast.plans.sql import ORACLE_SQL
from tests.conftest import assert_same_rows, duckdb_query, spark_to_pandas

JOBS = {name: getattr(jobs, name, None) or getattr(file_jobs, name) for name in ORACLE_SQL}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    actual = spark_to_pandas(JOBS[name](spark, base))
    expected = duckdb_query(ORACLE_SQL[name], base)
    expected.columns = list(actual.columns) if len(expected.columns) == len(actual.columns) else expected.columns
    assert_same_rows(actual, expected, rel=1e-7, abs_tol=1e-9)
