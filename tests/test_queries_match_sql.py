"""Physical plan checks for queries whose results must match their reference SQL in DuckDB."""

import pytest

from ledgerloom.catalog import QUERIES
from tests.support import get_executed_operators, get_physical_plan, records

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def test_executed_plans_have_no_cross_joins_or_row_wise_python_udfs(spark, awkward_dir):
    QUERIES["clean_transactions"](spark, awkward_dir)
    operators = get_executed_operators(spark)
    assert {"WriteFiles", "WindowGroupLimit"} <= operators and operators.isdisjoint(
        FORBIDDEN_OPERATORS
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("parse_amounts_strict", 0),
        ("total_customers", 2),
        ("retention_rate", 2),
        ("avg_orders_per_customer", 2),
    ],
)
def test_single_step_queries_scan_once_with_expected_shuffles(
    spark, sample_dir, name, shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
