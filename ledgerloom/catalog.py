"""Registry of named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.dashboard import queries as dashboard_queries
from ledgerloom.dashboard import step_queries as dashboard_steps
from ledgerloom.ledger import queries as ledger_queries
from ledgerloom.ledger import step_queries as ledger_steps
from ledgerloom.models import queries as model_queries
from ledgerloom.plans import queries as job_queries
from ledgerloom.plans import step_queries as job_steps
from ledgerloom.streaming import queries as stream_queries
from ledgerloom.warehouse import queries as warehouse_queries
from ledgerloom.warehouse import step_queries as warehouse_steps

QueryFunction = Callable[[SparkSession, str], DataFrame]


def _discover_queries(*modules: ModuleType) -> dict[str, QueryFunction]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOB_AND_REPORT_QUERIES = _discover_queries(
    job_queries,
    ledger_queries,
    dashboard_queries,
    warehouse_queries,
    stream_queries,
    model_queries,
)
STEP_QUERIES = _discover_queries(
    job_steps, ledger_steps, dashboard_steps, warehouse_steps
)
QUERIES = JOB_AND_REPORT_QUERIES | STEP_QUERIES
