"""Tests comparing each query with its reference SQL on regular and edge-case data."""

import pytest
from pyspark.sql import DataFrameWriter

from storepulse.queries.catalog import discover_queries
from storepulse.queries.statements import load_statement, list_statement_names
from tests.support import assert_same_rows, to_multiset, run_selected_concurrently, sql

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def folders(data_root, awkward_folder):
    return {"ordinary": str(data_root / "sf0.01"), "awkward": awkward_folder}


@pytest.fixture(scope="module")
def written_plans():
    """Capture the physical plan of every intermediate result that the jobs write to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield plans


@pytest.fixture(scope="module")
def results(request, spark, folders, written_plans):
    def run_query(name, data):
        result = discover_queries()[name](spark, folders[data])
        return (
            result.columns,
            to_multiset(result),
            result._jdf.queryExecution().executedPlan().toString(),
        )

    yield from run_selected_concurrently(request, run_query)


@pytest.mark.parametrize("data", ["ordinary", "awkward"])
@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(results, written_plans, folders, name, data):
    columns, rows, result_plan = results[name, data].result()
    expected = sql(folders[data], load_statement(name))
    assert columns == expected.columns
    assert rows
    assert_same_rows(rows, to_multiset(expected.fetchall()))
    plans = [result_plan, *(written_plans.pop() for _ in range(len(written_plans)))]
    assert not [
        plan for plan in plans if any(operator in plan for operator in SLOW_OPERATORS)
    ]
