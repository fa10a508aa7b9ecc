"""Tests for scalar column expressions. The malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import parsing
from ledgerloom.functions.money import format_amount
from ledgerloom.functions.text import fold_name, strip, title_case
from ledgerloom.sources.scratch import literal_table


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, cases, dtype="string"):
        input_df = literal_table(spark, [(value,) for value in cases], f"value {dtype}")
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect()) == cases
        )

    return assert_outputs


def test_parse_number_accepts_only_finite_decimals(check):
    valid_cases = {"-12": -12.0, ".5": 0.5, "3.": 3.0, "+1E3": 1000.0, "\t7\xa0\n": 7.0}
    invalid_inputs = [
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        "inf",
        "NaN",
        "1e999",
        "1e",
        ".",
        "",
        "1 2",
        "٣",
        "\x011",
        None,
    ]
    check(parsing.parse_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_only_parse_keyed_amount_strips_na_prefix(check):
    shared_cases = {
        "1 234,50": 1234.5,
        "1,500": 1.5,
        "1,234.56": None,
        "R100": None,
        "  ": None,
        "1\xa0000": None,
    }
    check(
        parsing.parse_keyed_amount, shared_cases | {"NA 12,5": 12.5, "NA NA -1": -1.0}
    )
    check(parsing.parse_amount, shared_cases | {"NA 12,5": None})


def test_parse_flag_truncates_within_int32_range(check):
    cases = {
        "1.9": 1,
        "-0.9": 0,
        "tRuE": 1,
        "FALSE": 0,
        "2147483647.5": 2147483647,
        "2147483648": None,
        "Y": None,
    }
    check(parsing.parse_flag, cases)


def test_parse_date_accepts_only_valid_calendar_dates(check):
    valid_cases = {
        "2024-02-29": date(2024, 2, 29),
        "2025-3-7": date(2025, 3, 7),
        "0001-01-01": date(1, 1, 1),
    }
    invalid_inputs = [
        "2025-02-29",
        "0000-01-01",
        "2025",
        "2025-01",
        "25-01-01",
        "2025-01-01 ",
        "2025-01-01\n",
        "2025-01-01T1",
    ]
    check(parsing.parse_date, valid_cases | dict.fromkeys(invalid_inputs))
    check(
        lambda text: parsing.parse_date(text, "dd/MM/yyyy"),
        {"07/03/2025": date(2025, 3, 7), "2025-03-07": None},
    )


def test_title_case_matches_python(check):
    labels = [
        "d'arune e-wallets NGO",
        "high-net o'neil 3rd SME",
        "a  b",
        "ÉLANDOR",
        "straße",
        "x_y$z\\w",
        "Ok-Then",
        "A",
        "",
    ]
    check(title_case, {label: label.title() for label in labels} | {None: None})


def test_strip_removes_only_unicode_whitespace(check):
    check(
        strip, {"\t\xa0 a b\N{IDEOGRAPHIC SPACE}\r\n": "a b", " ": "", "\x1fa": "\x1fa"}
    )


def test_fold_name_normalizes_only_case_and_accents(check):
    check(
        fold_name,
        {
            "Élan ": "elan ",
            "E\N{COMBINING ACUTE ACCENT}LAN": "elan",
            "Łøß": "łøß",
            "ﬁ": "ﬁ",
            None: None,
        },
    )


def test_amounts_are_formatted_exactly(check):
    expected = {
        "1234567.80": "1 234 567,80",
        "-0.05": "-0,05",
        "0.00": "0,00",
        "9999999999999999.99": "9 999 999 999 999 999,99",
    }
    check(
        format_amount,
        {Decimal(amount): text for amount, text in expected.items()} | {None: None},
        "decimal(18,2)",
    )
    check(format_amount, {2.675: "2,67", 1e15: "1 000 000 000 000 000,00"}, "double")
    check(
        lambda amount: format_amount(amount, ".", ","), {1234.5: "1.234,50"}, "double"
    )
    check(lambda amount: format_amount(amount, "", "."), {1234.5: "1234.50"}, "double")


def test_format_amount_rejects_identical_separators():
    with pytest.raises(ValueError):
        format_amount("amount", ",", ",")
