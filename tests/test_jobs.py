"""End-to-end tests for batch job outputs, reports and reruns."""

import json
from dataclasses import asdict

import pytest

from tests import shop
from tests.compare import assert_same_rows
from tests.stops import stopped_at
from tillroll.jobs import refresh as refresh_job
from tillroll.jobs.cleaning import clean_orders
from tillroll.jobs.evolving import load_evolving_files
from tillroll.plans.quality.thresholds import Thresholds
from tillroll.sources.files import REPORT_FILE
from tillroll.sources.keyed import KeyedTable
from tillroll.sources.schemas import MissingColumnsError


@pytest.fixture(scope="module")
def cleaned(spark, tmp_path_factory):
    """Clean the sample shop orders and return the output table's path."""
    base_dir = tmp_path_factory.mktemp("shop")
    clean_orders(
        spark, shop.write_order_file(base_dir / "in"), str(base_dir / "cleaned")
    )
    return str(base_dir / "cleaned")


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def test_cleaning_reports_each_step_and_overwrites_output(spark, tmp_path):
    source = shop.write_order_file(tmp_path / "in")
    target = str(tmp_path / "cleaned")
    for _ in range(2):
        report = clean_orders(spark, source, target)
    assert (report.total_records, report.unique_records, report.duplicate_records) == (
        8,
        7,
        1,
    )
    assert (report.outliers, report.no_amount, report.kept) == (1, 1, 5)
    assert report.thresholds == Thresholds(200, 20, 50)
    assert report.thresholds.fences.limits == (-25, 95)
    assert [name for name, n in report.nulls_before_fill.items() if n] == [
        "postal_code",
        "sales",
    ]
    assert [name for name, n in report.nulls_after_fill.items() if n] == ["sales"]
    assert (report.schema["Postal Code"], report.schema["Order Date"]) == (
        "int",
        "string",
    )
    assert json.loads((tmp_path / "cleaned" / REPORT_FILE).read_text()) == asdict(
        report
    )

    saved_df = spark.read.parquet(target)
    assert saved_df.columns == shop.HEADER.replace(" ", "_").split(",")
    assert saved_df.select("Order_Date", "Ship_Date").dtypes == [
        ("Order_Date", "date"),
        ("Ship_Date", "string"),
    ]
    postal_codes = {"O1": 100, "O2": 100, "O3": 200, "O4": 200, "O5": 200}
    assert_same_rows(
        saved_df.select("Order_ID", "Postal_Code").collect(), postal_codes.items()
    )


def test_cleaning_preserves_extra_columns_and_infers_types(spark, tmp_path):
    records = [f"Air,{n},0.{n},{record}" for n, record in enumerate(shop.RECORDS[:3])]
    header = f"Ship Mode,Qty.,Discount,{shop.HEADER}"
    source = shop.write_order_file(
        tmp_path / "in", "wide.csv", records, header, line_end="\r\n"
    )
    report = clean_orders(spark, source, str(tmp_path / "cleaned"))
    assert (report.duplicate_records, report.kept) == (0, 3)
    dtypes = spark.read.parquet(str(tmp_path / "cleaned")).dtypes
    assert dtypes[:3] == [
        ("Ship_Mode", "string"),
        ("Qty.", "int"),
        ("Discount", "double"),
    ]


def test_cleaning_preserves_extra_column_named_copies(spark, tmp_path):
    records = [f"7,{record}" for record in shop.RECORDS[:3]]
    source = shop.write_order_file(
        tmp_path / "in", "books.csv", records, f"Copies,{shop.HEADER}"
    )
    report = clean_orders(spark, source, str(tmp_path / "cleaned"))
    assert (report.total_records, report.kept) == (3, 2)
    assert {
        row.Copies for row in spark.read.parquet(str(tmp_path / "cleaned")).collect()
    } == {7}


def test_fence_factor_controls_outlier_bounds(spark, tmp_path):
    source = shop.write_order_file(tmp_path / "in")
    target = str(tmp_path / "cleaned")
    report = clean_orders(spark, source, target, fence_factor=0.25)
    assert report.thresholds.fences.limits == (12.5, 57.5)
    assert (report.outliers, report.kept) == (2, 4)
    with pytest.raises(ValueError, match="fence factor"):
        clean_orders(spark, source, target, fence_factor=-1)


def test_cleaning_rejects_missing_required_column(spark, tmp_path):
    source = shop.write_order_file(
        tmp_path / "in", header=shop.HEADER.replace("Sales", "Amount")
    )
    with pytest.raises(MissingColumnsError, match="sales"):
        clean_orders(spark, source, str(tmp_path / "cleaned"))


def test_cleaning_rejects_mismatched_headers(spark, tmp_path):
    source = shop.write_order_file(tmp_path / "in")
    swapped_header = shop.HEADER.replace("City,State", "State,City")
    shop.write_order_file(
        tmp_path / "in", "swapped.csv", shop.RECORDS[:1], swapped_header
    )
    with pytest.raises(Exception, match="header does not conform"):
        clean_orders(spark, source, str(tmp_path / "cleaned"))
    assert not (tmp_path / "cleaned").exists()


@pytest.mark.parametrize("target", ["in", "in/../in/", ".", "in/cleaned"])
def test_cleaning_rejects_output_path_overlapping_input(spark, tmp_path, target):
    with pytest.raises(ValueError, match="overlaps the input"):
        clean_orders(
            spark, shop.write_order_file(tmp_path / "in"), f"file:{tmp_path}/{target}"
        )
    assert (tmp_path / "in" / "orders.csv").exists()


def test_strict_cleaning_fails_on_invalid_date_and_preserves_existing_table(
    spark, tmp_path
):
    source = shop.write_order_file(tmp_path / "in")
    target = str(tmp_path / "cleaned")
    clean_orders(spark, source, target, strict_dates=True)
    # Deliberately corrupted: February has no 31st.
    shop.write_order_file(
        tmp_path / "in", "bad.csv", [shop.RECORDS[0].replace("01/02", "31/02")]
    )
    with pytest.raises(Exception, match="unreadable date in order_date: 31/02/2017"):
        clean_orders(spark, source, target, strict_dates=True)
    assert spark.read.parquet(target).count() == 5


@pytest.mark.parametrize(
    ("step", "remaining"),
    [
        ("clean_orders", ["cleaned", "star", "reports"]),
        ("save_star", ["star", "reports"]),
        ("save_reports", ["reports"]),
    ],
)
def test_refresh_resumes_from_interrupted_stage(spark, tmp_path, step, remaining):
    source = shop.write_order_file(tmp_path / "in")
    target = str(tmp_path / "out")
    with stopped_at(refresh_job, step, after=True):
        refresh_job.refresh(spark, source, target)
    assert refresh_job.refresh(spark, source, target) == remaining
    assert refresh_job.refresh(spark, source, target) == []
    for name, expected in shop.EXPECTED_REPORTS.items():
        assert_same_rows(
            spark.read.parquet(f"{target}/reports/{name}").collect(), expected
        )


def test_refresh_reruns_all_stages_on_new_input_file(spark, tmp_path):
    source = shop.write_order_file(tmp_path / "in")
    target = str(tmp_path / "out")
    refresh_job.refresh(spark, source, target)
    shop.write_order_file(
        tmp_path / "in", "later.csv", [shop.RECORDS[3].replace("2017", "2019")]
    )
    assert refresh_job.refresh(spark, source, target) == ["cleaned", "star", "reports"]
    yearly = spark.read.parquet(f"{target}/reports/yearly").collect()
    assert_same_rows(yearly, [*shop.EXPECTED_REPORTS["yearly"], (2019, 30.0)])


def test_files_with_evolving_schema_are_loaded_exactly_once(spark, tmp_path):
    def write_and_load(filename, header, *records):
        source = shop.write_order_file(tmp_path / "in", filename, records, header)
        return load_evolving_files(spark, source, str(tmp_path / "out"))

    write_and_load("first.csv", "Order ID,Sales", "O1,0", "O1,-0", "O2,NaN")
    with stopped_at(KeyedTable, "accumulate", after=True):
        write_and_load(
            "wider.csv", "Qty.,sales,Order ID", ",0.0,O1", "3,0,O1", ",NaN,O2,surplus"
        )
    result_df = write_and_load(
        "narrower.csv", "Order ID,,Ship Mode", "O1,unnamed,Air", "O3"
    )
    assert_same_rows(
        result_df.collect(),
        [
            ("O1", 0.0, None, None, 3),
            ("O1", 0.0, "3", None, 1),
            ("O1", None, None, "Air", 1),
            ("O2", float("nan"), None, None, 2),
            ("O3", None, None, None, 1),
        ],
    )
    report = json.loads((tmp_path / "out" / REPORT_FILE).read_text())
    assert report["nulls"] == {"Order_ID": 0, "Sales": 2, "Qty.": 4, "Ship_Mode": 4}
    assert list(report["schema"].values()) == ["string", "double", "string", "string"]
