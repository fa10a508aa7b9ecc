"""End-to-end tests for the cleaning and dashboard jobs, using a ledger small enough to verify by hand."""

import csv
import json
import time
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledgerloom.dashboard import measures
from ledgerloom.errors import InputError, RejectedRowsError
from ledgerloom.ledger import repairs
from ledgerloom.ledger.cleaning import CleaningRules, split_valid_and_rejected
from ledgerloom.ledger.fills import (
    build_fill_value_table,
    compute_fill_values,
    load_fill_values,
)
from ledgerloom.ledger.schema import AMOUNT_COLUMNS, LEDGER_COLUMNS
from ledgerloom.plans import cleaning, dashboard
from ledgerloom.plans.end_to_end import run_ledger_to_dashboard
from ledgerloom.plans.history import LedgerHistory
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import SECTION_COLUMN, literal_table, stage
from ledgerloom.sources.tables import read_table
from tests.support import (
    Stopped,
    assert_same_rows,
    get_data_file_mtimes,
    get_codegen_method_sizes,
    track_input_rows,
    expected_rows_from_sql,
    stop,
)

# Synthetic data with deliberately malformed values. The last three records fail validation.
LEDGER_CSV = """\
branch.code,transaction_id,date,customer_id,segment,product_category,region,country,\
budget_amount,actual_amount,cost,revenue,claim_flag,claim_amount,churn_flag,orders_count
B1,X1,2024-02-29,K1, retail ,insurance,Westrn Cape,south africa,"1 000,00","1 200,50",400,NA 2000,1,500,1,2
B1,X2,2023-01-01,K1,RETAIL,Insurance,Gauteng,South Africa,0,300,-100,1000,0,,1,1
B1,X3,2023-02-30,,sme,loans,Gauteng,,-600,500,200,,0,0,0,3
B1,X4,,K2,,Cards,,South Africa,NA,100,50,400,1,-40,0,1
B2,X1,2024-12-30,K9,sme,Savings,Gauteng,Namibia,200,900,10,5000,0,20,1,9
B2,X5,2023-07-01,K3,high-net,,Western Cape,South Africa,800,,,"1,500",0,0,0,2
B2,X6,2023-07-01,,Corporate,Investments,Western Cape,South Africa,,700,300,600,0,10,0,1
B2,X7,2030-01-01,K4,sme,Loans,Gauteng,Namibia,R12.50,1,1,1,Y,1,0,1
B2,X8,2030-01-01,K4,sme,Loans,Gauteng,Namibia,1,1,1,1,0,1
B2,X9,2030-01-01,K4,sme,Loans,Gauteng,Namibia,1,000,1,1,1,0,1,0,1
"""
LONG_ROWS = 2100
EXPECTED_KPIS = {
    "Total Revenue": 4801.5,
    "Total Cost": 1175,
    "Total Profit": 3626.5,
    "Total Budget": 2800,
    "Total Actual Spend": 3400.5,
    "Avg Budget Variance": 100.083333,
    "Avg Budget Variance %": 0.356767,
    "Loss Ratio": 0.168249,
    "Total Customers": 4,
    "Customer Retention Rate": 0.5,
    "Avg Orders per Customer": 2.5,
    "Regional Risk Exposure": 269.053391,
}


def read_csv_rows(directory):
    rows = [
        row
        for part_file in directory.glob("part-*")
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    return sorted(rows, key=lambda row: int(row.get("line_no", 0)))


def read_metrics_json(output_dir):
    (part_file,) = (output_dir / "metrics").glob("part-*")
    return json.loads(part_file.read_text())


@pytest.fixture(scope="module")
def raw_path(tmp_path_factory):
    path = tmp_path_factory.mktemp("raw") / "ledger.csv"
    path.write_text(LEDGER_CSV)
    return str(path)


@pytest.fixture(scope="module")
def long_path(tmp_path_factory):
    """Return the path to a CSV that repeats the valid records, with new transaction IDs for each copy."""
    header, *records = LEDGER_CSV.splitlines()[:-3]
    copies = (
        records[index % 7].replace(",X", f",X{index // 7}-")
        for index in range(LONG_ROWS)
    )
    path = tmp_path_factory.mktemp("long") / "ledger.csv"
    path.write_text("\n".join([header, *copies]))
    return str(path)


@pytest.fixture(scope="module")
def published(spark, raw_path, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("published")
    run_ledger_to_dashboard(spark, raw_path, str(output_dir))
    return output_dir


def test_fill_values_are_computed_before_deduplication_and_sign_correction(published):
    columns = (
        "line_no",
        "date",
        "customer_id",
        "segment",
        "budget_amount",
        "cost",
        "revenue",
        "claim_amount",
        "location",
    )
    assert [
        "|".join(row[name] for name in columns)
        for row in read_csv_rows(published / "cleaned")
    ] == [
        "1|2024-02-29|K1|Retail|1000.0|400.0|2000.0|500.0|Western Cape, South Africa",
        "2|2023-01-01|K1|Retail|0.0|100.0|1000.0|5.0|Gauteng, South Africa",
        "3|2024-12-30|ANONYMOUS|Sme|600.0|200.0|800.0|0.0|Gauteng, South Africa",
        "4|2024-12-30|K2|Retail|200.0|50.0|400.0|-40.0|",
        "6|2023-07-01|K3|High-Net|800.0|125.0|1.5|0.0|Western Cape, South Africa",
        "7|2023-07-01|ANONYMOUS|Corporate|200.0|300.0|600.0|10.0|Western Cape, South Africa",
    ]


def test_display_export_formats_amounts_and_preserves_extra_columns(published):
    first_row = read_csv_rows(published / "display")[0]
    assert (first_row["actual_amount"], first_row["branch.code"]) == ("1 200,50", "B1")


def test_quarantine_preserves_raw_rows_with_reject_reasons(published):
    assert [
        (row["budget_amount"], row["reject_reasons"])
        for row in read_csv_rows(published / "quarantine")
    ] == [
        ("R12.50", "bad_amount:budget_amount;bad_flag:claim_flag"),
        ("1", "missing_flag:churn_flag"),
        ("1", "surplus_fields"),
    ]
    assert [
        row["faulty_record"] for row in read_csv_rows(published / "quarantine")
    ] == ["", "", LEDGER_CSV.splitlines()[-1]]


def test_strict_mode_fails_on_unclosed_quote(spark, tmp_path):
    header, *records = LEDGER_CSV.splitlines()[:5]
    (tmp_path / "in.csv").write_text(
        f'{header},notes\r\n{records[0]}\n{records[1]},"oops\n{records[2]}\n{records[3]}\n'
    )
    with pytest.raises(RejectedRowsError, match="3 rows"):
        cleaning.run_cleaning(
            spark, str(tmp_path / "in.csv"), str(tmp_path / "out"), strict=True
        )
    assert {
        row["reject_reasons"] for row in read_csv_rows(tmp_path / "out" / "quarantine")
    } == {"unclosed_quote"}


@pytest.mark.parametrize(
    "texts",
    [
        ("2024-1-5", "2024-02-13"),
        ("2024/01/05", "2024/2/13"),
        ("2024-01-05 10:30:00", "2024-02-13T23:59:59.5"),
        ("01/05/2024", "02/13/2024 9:15"),
        ("05/01/2024", "13/02/2024"),
        ("5 Jan 2024", "13 Feb 2024"),
    ],
)
def test_auto_pattern_detects_date_format(spark, texts):
    input_df = literal_table(
        spark, [(text,) for text in ("soon", *texts)], "date string"
    )
    parsed_rows = repairs.parse_dates(input_df, pattern="auto").collect()
    assert [row.date for row in parsed_rows] == [
        None,
        date(2024, 1, 5),
        date(2024, 2, 13),
    ]


def test_star_schema_and_kpis_are_published(published):
    assert [len(read_csv_rows(published / name)) for name in dashboard.OUTPUTS[:4]] == [
        6,
        6,
        4,
        4,
    ]
    metrics = read_metrics_json(published)
    assert list(metrics) == [*EXPECTED_KPIS, "_formulas"]
    assert {name: metrics[name] for name in EXPECTED_KPIS} == pytest.approx(
        EXPECTED_KPIS, abs=1e-6
    )


def test_published_formulas_match_measures(spark, published):
    ledger_df = dashboard.read_cleaned_ledger(spark, str(published / "cleaned"))
    formula_values = ledger_df.selectExpr(
        *read_metrics_json(published)["_formulas"].values()
    ).first()
    measure_fns = (
        measures.loss_ratio,
        measures.retention_rate,
        measures.budget_variance_pct,
    )
    measure_values = [measure_fn(ledger_df).first()[-1] for measure_fn in measure_fns]
    assert list(formula_values) == pytest.approx(measure_values)
    assert measure_values == pytest.approx([0.168249, 0.75, 0.214464], abs=1e-6)


def test_failed_strict_run_writes_only_quarantine(spark, raw_path, tmp_path):
    with pytest.raises(RejectedRowsError, match="3 rows"):
        cleaning.run_cleaning(spark, raw_path, str(tmp_path), strict=True)
    assert [path.name for path in tmp_path.iterdir()] == ["quarantine"]


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (None, "not found"),
        ("", "lacks"),
        (LEDGER_CSV.replace("cost", "kost"), "lacks the columns cost"),
        (LEDGER_CSV, "more fields"),
    ],
    ids=["absent", "empty", "column", "surplus"],
)
def test_dashboard_writes_no_output_on_invalid_input(spark, tmp_path, content, message):
    if content is not None:
        (tmp_path / "in.csv").write_text(content)
    with pytest.raises(InputError, match=message):
        dashboard.run_dashboard_export(
            spark, str(tmp_path / "in.csv"), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_malformed_record_check_does_not_scan_valid_rows(spark, long_path):
    with track_input_rows(spark) as counts:
        ledger_df = dashboard.read_cleaned_ledger(spark, long_path)
    assert (ledger_df.columns, ledger_df.count()) == (list(LEDGER_COLUMNS), LONG_ROWS)
    assert 2 * LONG_ROWS < sum(counts) < 2.1 * LONG_ROWS


def test_dimensions_and_kpis_share_ledger_scans(spark, long_path, tmp_path):
    with track_input_rows(spark) as counts:
        dashboard.run_dashboard_export(spark, long_path, str(tmp_path))
    assert [len(read_csv_rows(tmp_path / name)) for name in dashboard.OUTPUTS[:4]] == [
        LONG_ROWS,
        7,
        5,
        7,
    ]
    # Two scans to parse the CSV, then one each for the fact table, the daily rollup and the customer rollup.
    assert 5 * LONG_ROWS < sum(counts) < 5.1 * LONG_ROWS


def test_interrupted_run_resumes_and_new_input_replaces_all_outputs(
    spark, tmp_path, monkeypatch
):
    input_path = tmp_path / "ledger.csv"
    output_dir = tmp_path / "out"
    input_path.write_text(LEDGER_CSV)

    def run_pipeline(fail_at=None):
        with monkeypatch.context() as patch:
            if fail_at:
                patch.setattr(*fail_at, stop)
            return run_ledger_to_dashboard(
                spark, str(input_path), str(output_dir)
            ).first()

    with pytest.raises(Stopped):
        run_pipeline(fail_at=(cleaning, "export_display"))
    with pytest.raises(Stopped):
        run_pipeline(fail_at=(dashboard, "write_metrics"))
    cleaned_mtimes = get_data_file_mtimes(output_dir / "cleaned")
    assert list(run_pipeline(fail_at=(cleaning, "run_cleaning"))) == pytest.approx(
        list(EXPECTED_KPIS.values()), abs=1e-6
    )

    output_mtimes = get_data_file_mtimes(output_dir)
    run_pipeline()
    assert (
        get_data_file_mtimes(output_dir) == output_mtimes
        and cleaned_mtimes.items() <= output_mtimes.items()
    )

    input_path.write_text(LEDGER_CSV.splitlines()[0])
    assert run_pipeline() == (0, 0, 0, 0, 0, None, None, 0, 1, 1, 0, None)
    assert not get_data_file_mtimes(output_dir).keys() & output_mtimes.keys()
    assert {path.name for path in output_mtimes} <= {
        path.name for path in get_data_file_mtimes(output_dir / "_replaced")
    }
    assert read_metrics_json(output_dir)["Regional Risk Exposure"] is None


def test_partitioned_staging_succeeds_when_concurrent_job_resets_writer_limit(spark):
    session = spark.newSession()
    slow_df = session.range(10, numPartitions=1).selectExpr(
        "id", "java_method('java.lang.Thread', 'sleep', 200L) AS nap"
    )
    input_df = slow_df.repartition(1).withColumn(SECTION_COLUMN, F.col("id") % 2)

    def reset_writer_limit():
        time.sleep(1.5)
        session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "0")

    staged_df, _ = run_concurrently(
        session, lambda: stage(input_df, "sections"), reset_writer_limit
    )
    assert sorted(staged_df.select("id", SECTION_COLUMN).collect()) == [
        (index, index % 2) for index in range(10)
    ]


def test_reading_rejected_rows_does_not_scan_valid_rows(spark, raw_path):
    _, rejected_df = split_valid_and_rejected(cleaning.read_raw_ledger(spark, raw_path))
    with track_input_rows(spark) as counts:
        assert sorted(row.line_no for row in rejected_df.collect()) == [8, 9, 10]
    assert counts == [3]


@pytest.mark.parametrize("copies", [0, 500])
def test_max_date_and_label_modes_share_one_scan(spark, copies):
    # Sme has the most rows but the fewest label combinations, Cards and Loans tie, and the latest date has null labels.
    rows = [(date(2024, 1, 1), "Sme", "Loans", None)] * 3 + [
        (date(2024, 5, 1), None, None, None)
    ] * 4
    rows += [(None, segment, "Cards", None) for segment in ("Retail", "", None)] + [
        (None, "Retail", "", None)
    ]
    ledger_df = literal_table(
        spark,
        rows * copies,
        "date date, segment string, product_category string, country string",
    )
    ledger_df = stage(
        ledger_df.withColumns(dict.fromkeys(AMOUNT_COLUMNS, F.lit(1.0))), "ledger"
    )
    with track_input_rows(spark) as counts:
        fill_values = list(compute_fill_values(ledger_df).values())
    assert fill_values == (
        [1.0] * 5 + [date(2024, 5, 1), "Sme", "Cards", None] if copies else [None] * 9
    )
    assert sum(counts) <= 2.1 * len(rows) * copies


def test_custom_cleaning_rules_and_fill_value_round_trip(spark, raw_path):
    rules = CleaningRules(region_spellings=(("teng", "TENG"),), unknown_customer="?")
    valid_df, _ = split_valid_and_rejected(
        cleaning.read_raw_ledger(spark, raw_path), rules
    )
    assert valid_df.filter("line_no = 3").select("region", "customer_id").first() == (
        "GauTENG",
        "?",
    )
    fill_values = load_fill_values(build_fill_value_table(valid_df))
    assert list(fill_values.values()) == [
        200,
        600,
        125,
        800,
        5,
        date(2024, 12, 30),
        "Retail",
        "Insurance",
        "South Africa",
    ]


@pytest.mark.parametrize(
    ("repair", "text"),
    [(repairs.parse_keyed_amounts, "R1"), (repairs.cast_flags, None)],
)
def test_strict_repairs_raise_on_unparseable_values(spark, repair, text):
    with pytest.raises(Exception, match="unreadable"):
        repair(
            literal_table(spark, [("1",), (text,)], "value string"),
            ["value"],
            strict=True,
        ).collect()


def test_history_merge_is_idempotent_and_append_only(spark, awkward_dir, tmp_path):
    history = LedgerHistory(spark, str(tmp_path))
    history.seed(read_table(spark, awkward_dir, "posted_transactions"))
    seeded_mtimes = get_data_file_mtimes(tmp_path)
    for _ in range(2):
        history.merge(read_table(spark, awkward_dir, "raw_transactions"))
    assert_same_rows(
        history.monthly_totals(),
        expected_rows_from_sql(awkward_dir, "merge_ledger_handover"),
    )
    assert (
        history.table.read()
        .groupBy("transaction_id")
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 1
    )
    assert seeded_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    fatal_lines = {
        row["line_no"]
        for row in expected_rows_from_sql(awkward_dir, "validate_raw_ledger")
        if row["fatal"]
    }
    assert sorted(row.line_no for row in history.quarantine.read().collect()) == sorted(
        fatal_lines
    )


def test_parsing_codegen_stays_within_jit_limit_in_untuned_session(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    method_sizes = []
    original_write = DataFrameWriter.parquet
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def record_sizes_and_write(writer, *args, **kwargs):
        method_sizes.extend(get_codegen_method_sizes(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_sizes_and_write)
    (path := tmp_path / "ledger.csv").write_text("\n".join(LEDGER_CSV.splitlines()[:5]))
    valid_df, _ = split_valid_and_rejected(cleaning.read_raw_ledger(session, str(path)))
    assert (
        valid_df.count()
        == dashboard.read_cleaned_ledger(session, str(path)).count()
        == 4
    )
    assert 0 < max(method_sizes) <= 8000
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "65535"
