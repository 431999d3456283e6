import pytest

from spendscope.llm import queries, queries_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_spans,
        queries.shared_lines,
        queries.benchmark_contamination,
        queries.near_duplicate_components,
    ],
)
def test_query_matches_reference_sql(spark, corpus, query):
    assert_matches_sql(
        query(spark, corpus), corpus, getattr(queries_sql, query.__name__.upper())
    )
