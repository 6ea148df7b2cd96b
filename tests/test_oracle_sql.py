"""Every job with a DuckDB statement must return the statement's rows."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from vitrine.plans import analysis, listing_jobs, variant_reports
from vitrine.plans.oracle_sql import ORACLE_SQL

JOBS = {}
for module in (variant_reports, analysis, listing_jobs):
    for name in ORACLE_SQL:
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_statement_has_a_job():
    assert set(ORACLE_SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_job_matches_sql(spark, request, name, folder_name):
    folder = request.getfixturevalue(folder_name)
    got_cols, got = spark_rows(JOBS[name](spark, folder))
    want_cols, want = duckdb_rows(ORACLE_SQL[name], folder)
    assert got_cols == want_cols
    assert_same_rows(got, want, f"{name}@{folder_name}")
