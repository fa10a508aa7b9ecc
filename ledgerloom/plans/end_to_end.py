"""Resumable pipeline that runs the cleaning job followed by the dashboard export."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.ledger.cleaning import DEFAULT_RULES, CleaningRules
from ledgerloom.plans import cleaning, dashboard
from ledgerloom.sources.files import (
    fingerprint,
    is_complete,
    read_text_file,
    require_input,
    write_text_file,
)


def run_ledger_to_dashboard(
    spark: SparkSession,
    raw_path: str,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the cleaning and dashboard outputs under `output_dir`, and return the published KPIs.

    A stage is skipped only if it already succeeded with the same input files and settings and its outputs are complete.
    """

    def run_stage(
        name: str,
        input_path: str,
        settings: object,
        outputs: Sequence[str],
        run_job: Callable,
    ) -> None:
        require_input(spark, input_path)
        marker_path = f"{output_dir}/_progress/{name}"
        success_marker = f"finished on {fingerprint(spark, input_path)} with {settings}"
        outputs_complete = all(
            is_complete(spark, f"{output_dir}/{output}") for output in outputs
        )
        if not outputs_complete or read_text_file(spark, marker_path) != success_marker:
            write_text_file(spark, marker_path, "started")
            run_job()
            write_text_file(spark, marker_path, success_marker)

    cleaned_path = f"{output_dir}/{cleaning.CLEANED}"
    run_stage(
        "cleaning",
        raw_path,
        rules,
        cleaning.OUTPUTS,
        lambda: cleaning.run_cleaning(spark, raw_path, output_dir, rules=rules),
    )
    run_stage(
        "dashboard",
        cleaned_path,
        (),
        dashboard.OUTPUTS,
        lambda: dashboard.run_dashboard_export(spark, cleaned_path, output_dir),
    )
    return dashboard.read_metrics(spark, output_dir)
