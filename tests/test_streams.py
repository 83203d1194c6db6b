"""Tests that streaming results are independent of arrival order, batching and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from tests.clusters import assert_valid_clustering, rfm_matrix, z_scores
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.shop import RECORDS, write_order_file
from tests.tables import (
    HEADER_LINE,
    append_table_file,
    make_dataframe,
    generate_messy_tables,
    write_tables,
)
from tillroll.catalog import expected_sql
from tillroll.plans.customers.rfm import get_customers_with_complete_rfm
from tillroll.plans.incremental.feed import refresh_rfm
from tillroll.sources.tables import read_table, stream_table
from tillroll.streaming import feed
from tillroll.streaming.corrections import stream_fact_corrections
from tillroll.streaming.landing import land_order_files, summarize_landed_files
from tillroll.streaming.runner import INTERVAL_SETTING
from tillroll.streaming.segments import stream_segment_updates

STREAMS = [
    feed.stream_dedup_orders,
    feed.stream_daily_sales,
    feed.stream_category_sales,
    feed.stream_customer_rfm,
    feed.stream_outlier_alerts,
    feed.stream_feed_quality,
    stream_fact_corrections,
]


def simulate_micro_batches(data_dir, num_batches=3):
    """Write messy tables, then append one batch of the feed and change log per iteration."""
    tables = generate_messy_tables(seed=11)
    streaming_tables = {
        name: tables.pop(name) for name in ("order_feed", "order_changes")
    }
    write_tables(data_dir, **tables)
    for batch_id in range(num_batches):
        for name, rows in streaming_tables.items():
            append_table_file(data_dir, name, rows[batch_id::num_batches])
        yield batch_id


def delete_last_commit(job_dir):
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").partition(".")[0] == str(last_batch_id):
            path.unlink()


def test_restart_without_new_data_returns_existing_table(spark, messy_data, tmp_path):
    first_run = feed.stream_feed_quality(spark, messy_data, str(tmp_path)).collect()
    assert_same_rows(
        feed.stream_feed_quality(spark, messy_data, str(tmp_path)).collect(), first_run
    )


def test_backlog_is_processed_in_bounded_batches(spark, messy_data, tmp_path):
    messages_df = stream_table(spark, messy_data, "order_feed", bytes_per_batch=1)
    daily_sales_df = feed.maintain_daily_sales(messages_df, str(tmp_path))
    assert_matches_sql(
        daily_sales_df, messy_data, expected_sql(feed.stream_daily_sales)
    )
    assert len(list((tmp_path / "table").iterdir())) == 2


def test_stream_with_trigger_interval_runs_until_stopped(spark, configure, tmp_path):
    configure({INTERVAL_SETTING: "100 milliseconds"})
    data_dir = write_tables(tmp_path / "data")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            feed.stream_dedup_orders, spark, data_dir, str(tmp_path / "job")
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for row_id in 1, 2, 1:
                append_table_file(data_dir, "order_feed", [{"row_id": row_id}])
                query.processAllAvailable()
        finally:
            query.stop()
        assert_same_rows(future.result().select("row_id").collect(), [(1,), (2,)])


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", order_feed=[{"row_id": 1}])
    feed.stream_dedup_orders(spark, data_dir, str(tmp_path / "job"))
    a_year_ago = time.time() - timedelta(days=365).total_seconds()
    os.utime(
        append_table_file(data_dir, "order_feed", [{"row_id": 2}]),
        (a_year_ago, a_year_ago),
    )
    assert feed.stream_dedup_orders(spark, data_dir, str(tmp_path / "job")).count() == 2


def test_stale_changes_do_not_override_newer_updates_or_deletes(spark, tmp_path):
    def make_change(change_id, hour, change_type, row_id):
        metadata = {"change_id": change_id, "changed_at": datetime(2025, 1, 1, hour)}
        return metadata | {
            "change_type": change_type,
            "row_id": row_id,
            "sales": float(change_id),
        }

    data_dir = str(tmp_path / "data")
    job_dir = str(tmp_path / "job")
    write_tables(
        data_dir,
        order_history=[{"row_id": 1, "sales": 9.0}, {"row_id": 2, "sales": 9.0}],
        order_changes=[
            make_change(1, 12, "delete", 1),
            make_change(2, 12, "update", 2),
        ],
    )
    stream_fact_corrections(spark, data_dir, job_dir)
    append_table_file(
        data_dir,
        "order_changes",
        [make_change(3, 11, "insert", 1), make_change(4, 11, "update", 2)],
    )
    corrected_df = stream_fact_corrections(spark, data_dir, job_dir)
    assert_same_rows(corrected_df.select("row_id", "sales").collect(), [(2, 2.0)])


def test_each_file_is_ingested_exactly_once(spark, tmp_path):
    def ingest_file(file_name, records):
        lines = [f"1,{record}" for record in records]
        source = write_order_file(tmp_path / "in", file_name, lines, HEADER_LINE)
        return summarize_landed_files(
            land_order_files(spark, source, str(tmp_path / "job"))
        )

    ingest_file("first day+.csv", RECORDS[:3])
    delete_last_commit(tmp_path / "job")
    ingest_file("empty.csv", [])
    assert_same_rows(
        ingest_file("später.csv", RECORDS[6:]).collect(),
        [
            ("first day+.csv", 3, 0, date(2017, 2, 1), date(2017, 3, 15), 0, 40.0),
            ("später.csv", 2, 0, date(2018, 7, 4), date(2018, 12, 31), 1, 9000.0),
        ],
    )


def test_file_with_mismatched_header_is_rejected(spark, tmp_path):
    swapped_header = HEADER_LINE.replace("City,State", "State,City")
    source = write_order_file(
        tmp_path / "in", "swapped.csv", [f"1,{RECORDS[0]}"], swapped_header
    )
    with pytest.raises(Exception, match="swapped.csv"):
        land_order_files(spark, source, str(tmp_path / "job"))
    write_order_file(tmp_path / "in", "swapped.csv", [f"1,{RECORDS[0]}"], HEADER_LINE)
    assert land_order_files(spark, source, str(tmp_path / "job")).count() == 1


def test_extra_column_in_custom_header_is_ingested(spark, tmp_path):
    header = f"Ship Mode,{HEADER_LINE}"
    source = write_order_file(
        tmp_path / "in", "wide.csv", [f"Air,1,{RECORDS[0]}"], header
    )
    landed_df = land_order_files(
        spark, source, str(tmp_path / "job"), header=header.split(",")
    )
    assert landed_df.select("ship_mode", "row_id", "sales").collect() == [
        ("Air", 1, 10.0)
    ]


def assert_segments_are_current(spark, rows, data_dir):
    expected_rfm = fetch_sql_rows(data_dir, expected_sql(refresh_rfm))
    assert_same_rows(
        [row[:4] for row in rows],
        [row[:4] for row in expected_rfm if row[1] is not None],
    )
    if rows:
        baseline_rfm = get_customers_with_complete_rfm(
            read_table(spark, data_dir, "order_history")
        ).collect()
        scaled_features = z_scores(rfm_matrix(rows), like=rfm_matrix(baseline_rfm))
        assert_valid_clustering(scaled_features, [row.segment for row in rows])


def test_streaming_segments_cover_history_and_feed(spark, data_dir):
    assert_segments_are_current(
        spark, stream_segment_updates(spark, data_dir).collect(), data_dir
    )


def test_batch_updates_only_affected_customers_and_is_idempotent(spark, tmp_path):
    today = date(2024, 12, 31)
    days_ago = {"A": 0, "B": 10, "C": 240, "D": 250, "E": 600, "F": 610, "G": 1000}
    history = [
        {
            "row_id": n,
            "customer_id": customer_id,
            "order_date": today - timedelta(days=days),
            "sales": 5.0,
        }
        for n, (customer_id, days) in enumerate(days_ago.items())
    ]
    duplicate_line, new_line = (
        {"row_id": n, "order_date": "02/01/2025", "sales": 1.0} for n in (0, 99)
    )
    messages = [duplicate_line | {"customer_id": "G"}, new_line | {"customer_id": "F"}]
    data_dir = write_tables(
        tmp_path / "data", order_history=history, order_feed=messages
    )
    job_dir = tmp_path / "job"
    first_run = stream_segment_updates(spark, data_dir, str(job_dir)).collect()

    # Two days later, F has two order lines totalling 6 and has moved from E's segment to A and B's.
    recent_segment = (2 + 12 + 0) / 3, (1 + 1 + 4) / 3, (5 + 5 + 12) / 3, "discount"
    expected = [
        *[(customer_id, *recent_segment) for customer_id in "ABF"],
        *[(customer_id, 247.0, 1.0, 5.0, None) for customer_id in "CD"],
        ("E", 602.0, 1.0, 5.0, "reactivate"),
        ("G", 1002.0, 1.0, 5.0, "reactivate"),
    ]
    assert_same_rows([(row.customer_id, *row[-4:]) for row in first_run], expected)
    (delta_dir,) = (job_dir / "table").glob("*-delta")
    assert [
        row.customer_id for row in spark.read.parquet(str(delta_dir)).collect()
    ] == ["F"]
    delete_last_commit(job_dir)
    assert sorted(
        stream_segment_updates(spark, data_dir, str(job_dir)).collect()
    ) == sorted(first_run)


def test_streaming_segments_are_fitted_once_feed_has_enough_customers(spark, tmp_path):
    sent_at = datetime(2025, 1, 1)
    order_dates = [sent_at - timedelta(days=n * n) for n in range(6)]
    messages = [
        {
            "row_id": n,
            "sent_at": sent_at,
            "customer_id": f"C{n}",
            "order_date": f"{order_date:%d/%m/%Y}",
        }
        for n, order_date in enumerate(order_dates)
    ]
    rows = stream_segment_updates(
        spark, write_tables(tmp_path, order_feed=messages)
    ).collect()
    assert len(rows) == 6 and {row.segment for row in rows} == {0, 1, 2, 3}


def test_deduplicates_messages_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    row_ids = [*range(400), *[7] * 200]
    random.Random(1).shuffle(row_ids)
    messages_df = make_dataframe(
        spark, "order_feed", [{"row_id": n, "sales": n / 2} for n in row_ids]
    )
    deduplicated_rows = feed.unique_lines(messages_df, "sales").collect()
    assert_same_rows(deduplicated_rows, [(n, n / 2) for n in range(400)])
