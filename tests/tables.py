"""Helpers for building small test tables. All names, places and data errors are synthetic."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.sources.schemas import ORDER_COLUMNS, ORDER_HEADER, TABLE_TYPES, to_ddl
from tillroll.sources.tables import table_path

HEADER_LINE = ",".join(ORDER_HEADER)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Strings that differ only in case, whitespace or Unicode normalization, or that need quoting. The
# last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "Café",
    "Café",
    "CAFÉ",
    " Café",
    "Café ",
    "",
    " ",
    'pad 8" x 10", ruled',
    "a\\b\\",
    "小型",
    "long " * 300,
    "～",
    "\U0001f600",
]
# Deliberately corrupted dates and numbers.
INVALID_DATES = [
    "2023-04-05",
    "5/4/2023",
    "05/04/23",
    "04/25/2023",
    "31/02/2023",
    "29/02/2023",
    "00/01/2023",
    "01/01/0000",
    "n/a",
    "",
    " 05/04/2023",
    "05/04/2023 00:00",
    "٠٥/٠٤/٢٠٢٣",
]
EDGE_CASE_NUMBERS = [
    "$5",
    "n/a",
    "12345-6789",
    " 7",
    "7 ",
    "+7",
    "-0",
    "007",
    "1.",
    ".5",
    "1e2",
    "1f",
    "0x10",
    "NaN",
    "nan",
    "Infinity",
    "2147483648",
    "9223372036854775808",
    "1_000",
    "-",
]


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using a standard table's schema; missing columns are null."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in TABLE_TYPES[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark, table_name, rows):
    """Build a DataFrame from dicts using a standard table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(TABLE_TYPES[table_name])
    )


def append_table_file(data_dir, table_name, rows):
    """Atomically add a Parquet file to a standard table and return the file path."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(make_arrow_table(table_name, rows), table_dir / "_arriving")
    return (table_dir / "_arriving").rename(table_dir / f"part-{part_number}.parquet")


def write_tables(data_dir, **tables):
    """Write two files per table to ``data_dir`` and return its path; omitted tables are empty."""
    for table_name in TABLE_TYPES:
        rows = tables.get(table_name, [])
        append_table_file(data_dir, table_name, rows[::2])
        append_table_file(data_dir, table_name, rows[1::2])
    return str(data_dir)


def csv_line(values):
    """Format ``values`` as a CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def numbered_lines(file_name, lines):
    """Build the ``order_csv_lines`` rows for one file."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def blank_tables():
    """Return two identical records per table, with every nullable field set to null."""
    timestamp = datetime(2025, 1, 1, 12)
    change = {
        "change_id": 1,
        "changed_at": timestamp,
        "change_type": "update",
        "row_id": 1,
    }
    return {
        "order_csv_lines": numbered_lines(
            "blank.csv", [HEADER_LINE, "," * 16, "," * 16]
        ),
        "raw_orders": [{}] * 2,
        "order_history": [{"postal_code": 1, "sales": 0.0}] * 2,
        "order_feed": [{"row_id": 1, "sent_at": timestamp}] * 2,
        "order_changes": [change] * 2,
    }


def generate_messy_tables(seed, size=600):
    """Generate tables with nulls, duplicates, ties and edge-case strings.

    Keys are skewed: about a third of the rows share one hot key.
    """
    generator = _OrderLineGenerator(seed, size)
    return {
        "order_csv_lines": generator.csv_lines(),
        "raw_orders": generator.with_repeats(
            [generator.raw_line() for _ in range(size)]
        ),
        "order_history": generator.with_repeats(
            [generator.line() for _ in range(size)]
        ),
        "order_feed": generator.with_repeats(
            [generator.message(size // 2 + n) for n in range(size)]
        ),
        "order_changes": generator.with_repeats(
            [generator.change(n) for n in range(size // 2)]
        ),
    }


class _OrderLineGenerator:
    def __init__(self, seed, size):
        self.random = random.Random(seed)
        self.size = size

    def sometimes(self, default, alternatives, probability=0.1):
        return (
            self.random.choice(alternatives)
            if self.random.random() < probability
            else default
        )

    def key(self, prefix, cardinality):
        skewed_key = self.sometimes(
            f"{prefix}{self.random.randrange(cardinality)}", [f"{prefix}0"], 1 / 3
        )
        return self.sometimes(
            self.sometimes(skewed_key, EDGE_CASE_STRINGS, 0.05), [None], 0.05
        )

    def line(self):
        rng = self.random
        order_date = date(2021, 1, 1) + timedelta(days=12 * rng.randrange(100))
        ship_date = order_date + timedelta(days=rng.randrange(-2, 9))
        product_id = self.key("P", 60)
        amount = rng.choice(
            [10.0, -10.0, 0.0, -0.0, 0.1, 0.2, *[rng.randrange(9000) / 100] * 8]
        )
        return {
            "row_id": self.sometimes(rng.randrange(self.size), [None, 5], 1 / 3),
            "order_id": self.key("O", self.size // 4),
            "order_date": self.sometimes(order_date, [None]),
            "ship_date": self.sometimes(
                f"{ship_date:%d/%m/%Y}", [None, "05/04/2023\n", *INVALID_DATES]
            ),
            "customer_id": self.key("C", self.size // 6),
            "customer_name": self.key("Name ", 2),
            "segment": self.key("Segment ", 2),
            "country": self.key("Country ", 2),
            "city": self.key("City ", 4),
            "state": self.key("State ", 3),
            "postal_code": self.sometimes(rng.randrange(-1, 40) * 1001, [12345], 1 / 3),
            "region": self.key("Region ", 3),
            "product_id": product_id,
            "category": self.key("Category ", 3),
            "sub_category": self.key("Kind ", 2),
            "product_name": self.sometimes(
                f"Item {product_id}", [self.key("Item P", 60)], 0.08
            ),
            "sales": amount,
        }

    def raw_line(self):
        line = self.line()
        order_date_text = line["order_date"] and f"{line['order_date']:%d/%m/%Y}"
        return line | {
            "order_date": self.sometimes(order_date_text, INVALID_DATES),
            "postal_code": self.sometimes(line["postal_code"], [None]),
            "sales": self.sometimes(
                line["sales"], [None, math.nan, 0.123456, 150.5, 1e6, -5e3]
            ),
        }

    def message(self, row_id):
        sent_at = datetime(2024, 3, 29) + timedelta(
            minutes=30 * self.random.randrange(200)
        )
        return self.raw_line() | {"row_id": row_id, "sent_at": sent_at}

    def change(self, change_id):
        change_type = self.random.choice(
            ["insert", "update", "update", "delete", "DELETE"]
        )
        line = {} if change_type == "delete" else self.line()
        return line | {
            "change_id": change_id,
            "changed_at": datetime(2025, 1, 1)
            + timedelta(seconds=self.random.randrange(4)),
            "change_type": change_type,
            "row_id": self.sometimes(
                5 * self.random.randrange(self.size // 4), [5], 1 / 3
            ),
            "sales": self.sometimes(line.get("sales"), [None, math.nan]),
        }

    def csv_text(self):
        line = self.raw_line()
        for column in "row_id", "postal_code", "sales":
            line[column] = self.sometimes(line[column], EDGE_CASE_NUMBERS, 0.05)
        text = csv_line([line[column] for column in ORDER_COLUMNS]).replace("\n", "")
        truncated = text[: self.random.randrange(len(text))]
        unclosed_quote = text[: text.find('"') + 1]
        malformed_lines = [
            truncated,
            truncated,
            unclosed_quote,
            text + ",checked",
            "x," + text,
            HEADER_LINE,
            "",
            "   ",
        ]
        return self.sometimes(text, malformed_lines, 0.2)

    def csv_lines(self):
        line_counts = {
            "big.csv": self.size // 2,
            "a b+c%.csv": 30,
            "ü.csv": 3,
            "bare.csv": 0,
        }
        rows = []
        for file_name, line_count in line_counts.items():
            lines = self.with_repeats([self.csv_text() for _ in range(line_count)])
            rows += numbered_lines(file_name, [HEADER_LINE, *lines])
        headerless_rows = numbered_lines(
            "headless.csv", [self.csv_text() for _ in range(6)]
        )[1:]
        return rows + headerless_rows

    def with_repeats(self, rows):
        rows = rows + rows[: len(rows) // 10] + rows[:1] * (len(rows) // 10)
        self.random.shuffle(rows)
        return rows
