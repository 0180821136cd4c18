"""Test the production queries against their reference SQL statements."""

import pytest

from tests.compare import assert_same_table, run_sql
from wardlink.llm import queries
from wardlink.plain_sql import plain_sql

QUERIES_WITH_SQL = [
    queries.document_duplicates,
    queries.embedding_duplicates,
    queries.benchmark_contamination,
    queries.url_verdicts,
    queries.archived_pages,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample, query):
    assert_same_table(query(spark, sample), run_sql(sample, plain_sql(query.__name__)))
