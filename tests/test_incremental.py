"""Incremental loads match a full recomputation regardless of interruptions and reruns."""

import json
from dataclasses import asdict
from datetime import date, datetime

import pytest
from pyspark.sql.functions import concat, lit, sha2

from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.plans import shuffle_write_bytes
from tests.stops import stopped_at
from tests.tables import (
    append_table_file,
    make_dataframe,
    generate_messy_tables,
    write_tables,
)
from tillroll.catalog import expected_sql
from tillroll.jobs.update import StoredMart, mart_update_job
from tillroll.plans.incremental import changes, feed
from tillroll.plans.quality.thresholds import Thresholds
from tillroll.sources.files import REPORT_FILE
from tillroll.sources.keyed import KeyedTable


def write_partial_tables(data_dir, table_name):
    """Write messy tables with half the rows of ``table_name`` and return its remaining rows."""
    tables = generate_messy_tables(seed=5)
    write_tables(data_dir, **tables | {table_name: tables[table_name][::2]})
    return tables[table_name][1::2]


def change(change_id, change_type, row_id, **fields):
    metadata = {
        "change_id": change_id,
        "changed_at": datetime(2025, 1, 1),
        "change_type": change_type,
    }
    return metadata | {"row_id": row_id, **fields}


def make_incompressible_history(spark, num_rows):
    """Build order lines with 512-character hashed order IDs that resist shuffle compression."""
    digests = [sha2(concat("id", lit(salt)), 512) for salt in "abcd"]
    ids_df = (
        spark.range(num_rows).select("id", concat(*digests)).toDF("row_id", "order_id")
    )
    return (
        make_dataframe(spark, "order_history", [{}])
        .drop(*ids_df.columns)
        .hint("broadcast")
        .crossJoin(ids_df)
    )


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the write", "after the write"]
)
@pytest.mark.parametrize(
    ("load", "arriving"),
    [
        (changes.merge_order_changes, "order_changes"),
        (changes.refresh_monthly_sales, "order_changes"),
        (feed.refresh_rfm, "order_feed"),
    ],
)
def test_interrupted_load_recovers_on_next_run(spark, tmp_path, load, arriving, after):
    data_dir = str(tmp_path / "data")
    job_dir = str(tmp_path / "job")
    remaining_rows = write_partial_tables(data_dir, arriving)
    load(spark, data_dir, job_dir)
    append_table_file(data_dir, arriving, remaining_rows[::2])
    with stopped_at(KeyedTable, "upsert", after):
        load(spark, data_dir, job_dir)
    append_table_file(data_dir, arriving, remaining_rows[1::2])
    assert_matches_sql(load(spark, data_dir, job_dir), data_dir, expected_sql(load))


def test_feed_is_appended_exactly_once_using_saved_thresholds(
    spark, tmp_path, monkeypatch
):
    data_dir = str(tmp_path / "data")
    job_dir = str(tmp_path / "job")
    remaining_rows = write_partial_tables(data_dir, "order_feed")
    feed.append_cleaned_feed(spark, data_dir, job_dir)
    monkeypatch.delattr(Thresholds, "of")
    append_table_file(data_dir, "order_feed", remaining_rows)
    assert not feed.append_cleaned_feed(spark, data_dir, job_dir).isEmpty()
    assert feed.append_cleaned_feed(spark, data_dir, job_dir).isEmpty()
    history = fetch_sql_rows(data_dir, "SELECT * FROM order_history")
    appended = fetch_sql_rows(data_dir, expected_sql(feed.append_cleaned_feed))
    assert_same_rows(
        spark.read.parquet(f"{job_dir}/lines").collect(), history + appended
    )


def test_customer_dim_upsert_is_idempotent(spark, messy_data, tmp_path):
    first = feed.upsert_customer_dim(spark, messy_data, str(tmp_path)).collect()
    second = feed.upsert_customer_dim(spark, messy_data, str(tmp_path)).collect()
    assert_same_rows(second, [(*row[:-1], "unchanged") for row in first])


def test_merge_report_counts_affected_row_ids(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["row_id"])
    table.replace(
        make_dataframe(
            spark, "order_history", [{"row_id": n} for n in (1, 1, 2, 3, None)]
        )
    )
    change_log = [
        change(1, "insert", 1),
        change(2, "delete", 2),
        change(3, "update", 7),
        change(4, "insert", 8),
        change(5, "delete", 9),
    ]
    report = changes.merge_changes(
        table, make_dataframe(spark, "order_changes", change_log + change_log)
    )
    assert report == changes.MergeReport(inserted=2, updated=1, deleted=1)
    assert json.loads((tmp_path / REPORT_FILE).read_text()) == asdict(report)
    assert_same_rows(
        table.read().select("row_id").collect(), [(1,), (3,), (7,), (8,), (None,)]
    )


def test_large_merge_does_not_shuffle_target_table(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    table = KeyedTable(spark, str(tmp_path), ["row_id"])
    table.replace(make_incompressible_history(spark, 20_000))
    changes_df = make_dataframe(
        spark, "order_changes", [change(n, "delete", n) for n in range(0, 20_000, 100)]
    )
    bytes_before = shuffle_write_bytes(spark)
    assert changes.merge_changes(table, changes_df) == changes.MergeReport(0, 0, 200)
    remaining_ids = sorted(row.row_id for row in table.read().collect())
    assert remaining_ids == [n for n in range(20_000) if n % 100]
    assert 0 < shuffle_write_bytes(spark) - bytes_before < 20_000 * 512 / 10


def test_only_affected_months_are_rewritten(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    job_dir = tmp_path / "job"
    history = [
        {"row_id": n, "order_date": date(2024, n, 1), "sales": 10.0} for n in (1, 2)
    ]
    month_change = change(1, "update", 2, order_date=date(2024, 3, 1), sales=7.0)
    write_tables(data_dir, order_history=history, order_changes=[month_change])
    changes.refresh_monthly_sales(spark, data_dir, str(job_dir))
    (delta_dir,) = job_dir.glob("*-delta")
    assert sorted(
        row.month for row in spark.read.parquet(str(delta_dir)).collect()
    ) == [2, 3]

    append_table_file(data_dir, "order_changes", [change(2, "delete", 2)])
    assert_same_rows(
        changes.refresh_monthly_sales(spark, data_dir, str(job_dir)).collect(),
        [(2024, 1, 1, 10.0, 1, 10.0), (2024, 2, 1, 10.0, 0, 0.0)],
    )


def test_large_mart_update_does_not_shuffle_existing_rows(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    mart = StoredMart(spark, str(tmp_path))
    history_df = make_incompressible_history(spark, 20_000)
    feed_df = make_dataframe(
        spark,
        "order_feed",
        [{"row_id": n, "sales": 5.0} for n in range(19_800, 20_200)],
    )
    changes_df = make_dataframe(
        spark, "order_changes", [change(n, "delete", n) for n in range(0, 20_200, 100)]
    )
    bytes_before = shuffle_write_bytes(spark)
    mart.update(history_df, feed_df, changes_df, Thresholds(1, 1.0, 9.0))
    assert 0 < shuffle_write_bytes(spark) - bytes_before < 20_000 * 512 / 10
    remaining_ids = sorted(
        row.row_id for row in mart.tables["fact_trans"].read().collect()
    )
    assert remaining_ids == [n for n in range(20_200) if n % 100]
    report = json.loads((tmp_path / "loads" / "1" / REPORT_FILE).read_text())
    assert report == {"lines_added": 198, "lines_removed": 200}
