"""Compare each query that has an exact expected result against its reference SQL run in DuckDB."""

import pytest

from annals.queries.expected import expected_sql, queries_with_expected_sql
from annals.queries.index import all_queries
from tests.support import assert_matches_sql, physical_plan

QUERIES = all_queries()


@pytest.mark.parametrize("name", queries_with_expected_sql())
def test_query_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), sample_dir, expected_sql(name))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", queries_with_expected_sql())
def test_query_matches_sql_on_edge_case_tables_with_large_scale_plans(
    spark, hostile_dir, name
):
    result_df = QUERIES[name](spark, hostile_dir)
    assert_matches_sql(result_df, hostile_dir, expected_sql(name))

    plan = physical_plan(result_df)
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert slow_operator not in plan
