"""Test that every job with a reference SQL query returns exactly that query's result."""

import pytest

from tests.compare import assert_same_table, run_sql
from wardlink.jobs import JOBS
from wardlink.plain_sql import plain_sql, find_statement_files

JOBS_WITH_SQL = [name for name in JOBS if name in find_statement_files()]

# Alternative datasets for cases where the default would produce no rows to compare.
DATASET_OVERRIDES = {("diagnosis_mortality_scan", "crowded"): "crowded_with_histories"}


@pytest.mark.parametrize("tables", ["sample", "crowded", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, name, tables):
    source_dir = request.getfixturevalue(DATASET_OVERRIDES.get((name, tables), tables))
    expected = run_sql(source_dir, plain_sql(name))
    assert expected.num_rows > 0 or tables == "empty"
    assert_same_table(JOBS[name](spark, source_dir), expected)
