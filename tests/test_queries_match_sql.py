"""Check that every query with reference SQL returns the same results as DuckDB."""

import importlib
import importlib.util

import pytest

from churnlake.queries.catalog import get_named_queries
from tests.helpers import assert_matches_sql, data_dir, get_physical_plan

QUERIES = get_named_queries()


def get_reference_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_shared_tables(spark, name):
    input_dir = data_dir("sf0.01")
    result = QUERIES[name](spark, input_dir)
    assert_matches_sql(result.toArrow(), get_reference_sql(name), input_dir)
    plan = get_physical_plan(result)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_split_groups_and_broadcast_disabled(
    awkward_spark, odd_dir, name
):
    result = QUERIES[name](awkward_spark, odd_dir).toArrow()
    assert result.num_rows > 0
    assert_matches_sql(result, get_reference_sql(name), odd_dir)
