"""Generators for small edge-case input tables. All values, including the malformed ones, are synthetic."""

import csv
import io
import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloom.ledger.schema import AMOUNT_COLUMNS, RAW_COLUMNS
from ledgerloom.sources.tables import SCHEMAS, table_path
from ledgerloom.warehouse.schema import MEASURES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "decimal(7,2)": pa.decimal128(7, 2),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(24,4)": pa.decimal128(24, 4),
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\",
    "#1",
    "é✓😀",
    " pad ",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "nan",
    "1 234,50",
    "NA 12,5",
    "-7",
    "+.5",
    "3.",
    "1e3",
    "\t12\xa0",
    "1,500",
    "-0",
    "0",
]
INVALID_AMOUNTS = [
    "R12.50",
    "1,234.56",
    "  ",
    "1d",
    "0x1p3",
    "1_000",
    "inf",
    "1e999",
    "NA ",
    "١٢",
]
EDGE_CASE_DATES = [
    None,
    "NA",
    "2025-3-7",
    "2025-02-30",
    "07/03/2025",
    "2025",
    " 2025-01-01",
    "0000-01-01",
    "0001-1-1",
]
EDGE_CASE_LABELS = [
    None,
    "null",
    " ",
    "none",
    "d'arune e-wallets NGO",
    "\tRETAIL\xa0",
    "élan 3rd",
    "two  gaps",
    "a,b",
]
PRODUCTS = [
    "Bench",
    "BENCH",
    "Bénch",
    "Bench ",
    "Winch",
    "Crate",
    "",
    None,
    "😀" * 50,
    "x" * 51,
]
CATEGORIES = ["Garden", "Kitchen", "", None, "c" * 51]


def create_arrow_table(table_name, rows):
    """Create an Arrow table from dicts using the named input table's schema. Missing fields are null."""
    columns = (column.split() for column in re.split(r",\s", SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    )


def write_tables(data_dir, tables):
    for table_name, rows in tables.items():
        pq.write_table(
            create_arrow_table(table_name, rows), table_path(data_dir, table_name)
        )
    return str(data_dir)


def create_input_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def generate_edge_case_tables(seed=0):
    """Generate all eleven input tables.

    The data includes nulls, ties, duplicates, orphaned foreign keys, edge-case strings
    and a skewed key that covers a third of the rows.
    """
    rng = _RandomDataGenerator(seed)
    return {
        "raw_transactions": [
            {"line_no": 3 * line + 1, **_generate_raw_record(rng)}
            for line in range(400)
        ],
        "posted_transactions": [
            _generate_posted_row(rng, 1000 * line) for line in range(600)
        ],
        "ledger_files": _generate_uploads(rng),
        **_generate_dimensions(rng),
        "fact_sales": rng.with_repeats([_generate_sale(rng) for _ in range(600)]),
        "sales_feed": rng.with_repeats(
            [_generate_feed_row(rng, feed_id) for feed_id in range(300)]
        ),
        "product_changes": rng.with_repeats(
            [_generate_product_change(rng, change_id) for change_id in range(200)]
        ),
    }


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def money(self, nulls=0.05):
        amount = self.mostly(
            Decimal(self.randrange(1, 90_000)) / 100,
            [Decimal(0), Decimal(100), Decimal("-250.05")],
            0.3,
        )
        return self.mostly(amount, [None], nulls)

    def with_repeats(self, rows):
        return rows + self.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _generate_raw_record(rng):
    def generate_amount():
        return rng.mostly(
            rng.mostly(str(rng.money(nulls=0)), EDGE_CASE_AMOUNTS, 0.4),
            INVALID_AMOUNTS,
            0.03,
        )

    def generate_flag():
        valid_flag = rng.choice(
            ["0", "0", "1", "1.0", "TRUE", "false", "2", "1.7", " 1 ", "-0.9"]
        )
        return rng.mostly(
            valid_flag, [None, "NA", "Y", "1,0", " true", "2147483648"], 0.04
        )

    return {
        "transaction_id": rng.mostly(
            f"T{rng.randrange(500)}", [None, "NA", "PENDING", "PENDING", "t1 "], 0.3
        ),
        "date": rng.mostly(
            str(date(2025, 1, 1) + timedelta(rng.randrange(200))), EDGE_CASE_DATES, 0.3
        ),
        "customer_id": rng.mostly(
            f"C{rng.randrange(30)}", [None, "n/a", "C1", "C1", " C1"], 0.4
        ),
        "segment": rng.mostly(rng.choice(["Retail", "sme"]), EDGE_CASE_LABELS, 0.4),
        "product_category": rng.mostly(
            rng.choice(["insurance", "Loans"]), EDGE_CASE_LABELS, 0.3
        ),
        "region": rng.choice(
            [
                "Westrn Cape",
                "Upper Westrn Cape",
                "westrn cape",
                "Moor",
                " moor",
                "Mor",
                None,
                "NULL",
            ]
        ),
        "country": rng.mostly("Marovia", EDGE_CASE_LABELS, 0.4),
        **{name: generate_amount() for name in AMOUNT_COLUMNS},
        "claim_flag": generate_flag(),
        "churn_flag": generate_flag(),
        "orders_count": rng.choice(
            ["1", "2", "3.9", "several", "true", "1e10", None, ""]
        ),
        "notes": rng.mostly(None, [*EDGE_CASE_TEXTS, "long, " * 4000], 0.3),
    }


def _generate_posted_row(rng, line_no):
    return {
        "line_no": line_no,
        "transaction_id": rng.mostly(f"T{rng.randrange(400, 2000)}", [None, "", "NA"]),
        "date": date(2023, 2, 20)
        + timedelta(rng.choice([0, 89, 90, 91, 300, 480, 600]) + rng.randrange(25)),
        "customer_id": rng.mostly(
            f"C{rng.randrange(60)}", ["HOT"] * 6 + ["ANONYMOUS", "", "😀", "ｚ"], 0.55
        ),
        "segment": rng.mostly(
            rng.choice(["Retail", "Sme"]), [None, *EDGE_CASE_TEXTS], 0.2
        ),
        "product_category": rng.choice(
            ["Insurance", "Insurance", "Loans", "Cards", "insurance", None]
        ),
        "region": rng.mostly(
            rng.choice(["North", "South"]), [None, None, "", "None", f"R{line_no}"], 0.2
        ),
        "country": rng.mostly("Marovia", [None, "Élandor"]),
        **{name: rng.money() for name in AMOUNT_COLUMNS},
        "claim_flag": rng.mostly(0, [1, 1, 2], 0.3),
        "churn_flag": rng.mostly(0, [1, 1, 2], 0.15),
        "orders_count": rng.mostly(rng.randrange(5), [None]),
    }


def _generate_uploads(rng):
    def generate_csv_content():
        header = rng.mostly(
            list(RAW_COLUMNS),
            [RAW_COLUMNS[:-1], RAW_COLUMNS[3:], [*RAW_COLUMNS, "Date"]],
            0.5,
        )
        header = rng.sample(header, len(header))
        buffer = io.StringIO()
        newline = rng.choice(["\n", "\r\n"])
        writer = csv.writer(
            buffer,
            lineterminator=newline,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        buffer.write(rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}", newline]))
        writer.writerow(header)
        for _ in range(rng.choice([0, 1, 5, 20])):
            record = _generate_raw_record(rng)
            fields = [record.get(name, "other") for name in header]
            writer.writerow(
                rng.mostly(fields, [fields[:4], [*fields, ""], [], [""], [" "]], 0.25)
            )
        return rng.choice([str, lambda content: content.removesuffix(newline)])(
            buffer.getvalue()
        )

    files = [
        {
            "file_name": f"branch/{index % 30}.csv",
            "content": rng.mostly(generate_csv_content(), [None, "", "\n"]),
        }
        for index in range(40)
    ]
    return [
        {
            "file_id": file_id,
            "stage": rng.choice(["raw", "raw", "cleaned", "cleaned", "Raw"]),
            **file,
        }
        for file_id, file in enumerate(rng.with_repeats(files))
    ]


def _generate_dimensions(rng):
    def build_keyed_rows(columns, *values):
        return [
            dict(zip(columns, (key, *row), strict=True))
            for key, row in enumerate(values, 1)
        ]

    days = [date(2018, 12, 20) + timedelta(offset) for offset in range(0, 800, 7)]
    created_at = datetime(2017, 3, 12, 2, 30)
    return {
        "dim_date": [
            {
                "date_key": int(f"{day:%Y%m%d}"),
                "date": day,
                "day": day.day,
                "month_number": day.month,
                "month_name": f"{day:%B}",
                "quarter": (day.month + 2) // 3,
                "year": day.year,
                "day_of_week": day.isoweekday() % 7 + 1,
                "day_of_week_name": f"{day:%A}",
                "is_weekend": day.isoweekday() > 5,
            }
            for day in days
        ],
        "dim_product": build_keyed_rows(
            (
                "product_key",
                "product_name",
                "product_category",
                "created_date",
                "modified_date",
            ),
            *(
                (name, rng.choice(CATEGORIES), *rng.choices([created_at, None], k=2))
                for name in PRODUCTS * 2
            ),
        ),
        "dim_segment": build_keyed_rows(
            ("segment_key", "segment_name", "segment_description"),
            ("Web", None),
            ("Web", "d"),
            ("WEB", "d" * 101),
            (None, "d"),
        ),
        "dim_country": build_keyed_rows(
            ("country_key", "country_name", "country_code", "region"),
            ("Élandor", "ELD", "North"),
            ("Elandor", None, None),
            ("Élandor", "ELDR", "North"),
            (None, "XX", None),
        ),
        "dim_discount_band": build_keyed_rows(
            ("discount_band_key", "band_name", "min_discount", "max_discount"),
            ("Deep", Decimal("4.50"), Decimal(20)),
            (None, Decimal("-1.50"), Decimal(5)),
            ("Backwards", Decimal(9), Decimal(1)),
            ("Open", None, Decimal(50)),
            ("Clearance and write-off stock", Decimal(50), Decimal(1000)),
        ),
    }


def _generate_sale(rng):
    def maybe_corrupt_key(key):
        return rng.mostly(key, [None, 0, -1, 404], 0.04)

    day = date(2018, 12, 20) + timedelta(7 * rng.randrange(0, 115, 6))
    return {
        "sales_key": maybe_corrupt_key(rng.randrange(1, 4000)),
        "date_key": maybe_corrupt_key(int(f"{day:%Y%m%d}")),
        "product_key": maybe_corrupt_key(rng.mostly(rng.randint(1, 20), [1], 0.33)),
        "segment_key": maybe_corrupt_key(rng.randint(1, 4)),
        "country_key": maybe_corrupt_key(rng.randint(1, 4)),
        "discount_band_key": maybe_corrupt_key(rng.randint(1, 5)),
        **{name: rng.money(nulls=0.03) for name in MEASURES},
        "record_created": rng.choice(
            [
                None,
                datetime(2020, 10, 1),
                datetime(2019, 5, 1),
                datetime(2021, 3, 14, 2, 30),
            ]
        ),
    }


def _generate_feed_row(rng, feed_id):
    boundary_values = [
        Decimal(text)
        for text in (
            "0.005",
            "-0.005",
            "0.0049",
            "9999999999999999.9949",
            "-9999999999999999.995",
        )
    ]
    sent_at = datetime(2021, 3, 14) + timedelta(
        minutes=rng.choice([0, 150, 60 * 24 * 30]) + rng.randrange(300)
    )
    return {
        "feed_id": feed_id,
        "sent_at": sent_at,
        "sale_date": rng.mostly(
            sent_at.date() - timedelta(rng.randint(-1, 3)),
            [None, date(2018, 12, 20), date(2018, 1, 1)],
        ),
        "product_name": rng.mostly(rng.choice(PRODUCTS), ["New"], 0.33),
        "product_category": rng.mostly("Garden", CATEGORIES, 0.5),
        "segment_name": rng.mostly("Web", ["web", "Fleet", "", None, "s" * 51], 0.3),
        "segment_description": rng.choice([None, "first", "second", "d" * 101]),
        "country_name": rng.mostly(
            "Élandor", ["Quoral", "quoral", None, "c" * 51], 0.3
        ),
        "country_code": rng.choice([None, "QRL", "Q", "QRLX"]),
        "region": rng.choice([None, "Isles", "r" * 51]),
        "discount_pct": rng.mostly(
            Decimal(10),
            [None, *map(Decimal, ("-1.5", "-1.51", "4.5", "5", "20.01", "1000"))],
            0.4,
        ),
        **{
            name: rng.mostly(rng.money(nulls=0.01), boundary_values, 0.04)
            for name in MEASURES
        },
        "discounts": rng.money(nulls=0.3),
        "record_created": rng.choice([None, sent_at]),
        "omitted": rng.choice(
            [
                None,
                [],
                ["discounts"],
                [None, "Discounts"],
                ["record_created", "discounts"],
            ]
        ),
    }


def _generate_product_change(rng, change_id):
    return {
        "change_id": change_id,
        "product_key": rng.mostly(rng.randint(5, 40), [1, 1, 1, 1, None], 0.4),
        "product_name": rng.mostly("Bench", PRODUCTS, 0.3),
        "product_category": rng.mostly(None, CATEGORIES, 0.3),
        "changed_at": datetime(2021, 3, 14)
        + timedelta(hours=change_id // 10 - rng.mostly(0, [5, 9], 0.2)),
    }
