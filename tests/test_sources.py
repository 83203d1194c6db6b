"""Tests for CSV sources, keyed tables, JDBC databases and scratch storage."""

import csv
from datetime import date, timedelta
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rtrim

from tests.compare import assert_same_rows
from tests.shop import write_order_file
from tests.tables import HEADER_LINE, EDGE_CASE_STRINGS, csv_line, make_dataframe
from tillroll.plans.customers.rfm import customer_strategy
from tillroll.plans.ingest.csv_lines import csv_quarantine, csv_typed_ingest
from tillroll.plans.quality.duplicates import dedup_orders
from tillroll.scratch import disposable_scratch, get_shared_folder
from tillroll.sources import csv_files, files
from tillroll.sources.database import Database, LoadMismatchError, open_database
from tillroll.sources.keyed import DELETED, LOAD_NO, KeyedTable
from tillroll.sources.known_ids import save_ids, exclude_known_ids
from tillroll.sources.schemas import MissingColumnsError
from tillroll.sources.tables import (
    append_rows,
    read_table,
    save_table,
    create_small_dataframe,
    table_path,
)

FIELDS = st.lists(st.text(alphabet='a ,"\\é#', max_size=5), min_size=2, max_size=5)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(FIELDS, st.integers(1, 40)), min_size=20, max_size=40))
def test_split_fields_matches_csv_module_on_complete_and_truncated_lines(
    spark, records
):
    lines = [("x," + csv_line(fields)[:length],) for fields, length in records]
    field_names = list("abcd")
    parsed_df = create_small_dataframe(spark, lines, "line string").select(
        "line",
        csv_files.split_fields("line", field_names),
        csv_files.field_count("line"),
    )
    for line, fields, count in parsed_df.collect():
        (expected,) = csv.reader([line])
        assert count == len(expected)
        assert list(fields) == [field or None for field in (expected + [""] * 4)[:4]]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", ["64", "1m"])
def test_csv_reader_skips_only_headers_and_blank_lines(
    spark, configure, tmp_path, line_end, split_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        }
    )
    header = "Order ID,Product Name"
    # Deliberately malformed and edge-case lines.
    lines = [
        "\t",
        "",
        "  ",
        'O1,"two\rparts"',
        header,
        'O2,"cut off',
        *["O3,plain"] * 20,
    ]
    for file_name in "one.csv", "two.csv":
        write_order_file(
            tmp_path, file_name, lines, "\N{BYTE ORDER MARK}" + header, line_end
        )
    records_df = csv_files.read_order_files(spark, str(tmp_path), header.split(","))
    expected = [
        ("\t", None),
        ("O1", "two\rparts"),
        header.split(","),
        ("O2", "cut off"),
    ]
    assert_same_rows(records_df.collect(), 2 * (expected + [("O3", "plain")] * 20))
    assert records_df.filter("order_id = 'O1'").count() == 2


def test_csv_export_writes_headers_and_round_trips(spark, tmp_path):
    names = [
        *filter(None, EDGE_CASE_STRINGS),
        "two\nlines",
        "three\r\nlines\r",
        '"',
        "#1",
        "null",
        "\0",
    ]
    df = make_dataframe(
        spark,
        "raw_orders",
        [{"product_name": name, "sales": 0.1 * 3} for name in names],
    )
    for _ in range(2):
        csv_files.export_orders(df.repartition(3), str(tmp_path))
    headers = [
        path.read_text(encoding="utf-8").split("\n")[0]
        for path in tmp_path.glob("*.csv")
    ]
    assert headers == [HEADER_LINE] * 3
    assert set(csv_files.read_exported_orders(spark, str(tmp_path)).collect()) == {
        *df.collect()
    }


def test_every_record_is_either_accepted_or_quarantined(spark, messy_data, tmp_path):
    rejected_keys = {
        row[:2] for row in csv_quarantine(spark, messy_data, str(tmp_path)).collect()
    }
    records = csv_typed_ingest(spark, messy_data).collect()
    valid_rows = [row for row in records if row[:2] not in rejected_keys]
    accepted_rows = spark.read.parquet(str(tmp_path / "status=accepted")).collect()
    assert_same_rows(accepted_rows, [(*row, None, None) for row in valid_rows])


def test_campaign_lists_are_partitioned_by_strategy(spark, sample_data, tmp_path):
    customers = customer_strategy(spark, sample_data, str(tmp_path)).collect()
    for strategy in "loyalty", "discount", "reactivate":
        partition_rows = spark.read.parquet(
            str(tmp_path / f"strategy={strategy}")
        ).collect()
        assert_same_rows(
            partition_rows, [row[:-1] for row in customers if row.strategy == strategy]
        )


@pytest.mark.parametrize(
    ("table", "absent"), [("raw_orders", "sales"), ("order_feed", "row_id")]
)
def test_read_table_raises_on_missing_column(spark, tmp_path, table, absent):
    save_table(
        make_dataframe(spark, table, [{}]).drop(absent),
        table_path(str(tmp_path), table),
    )
    with pytest.raises(MissingColumnsError, match=f"lacks the columns {absent}"):
        read_table(spark, str(tmp_path), table)


def test_append_rows_reads_back_only_new_files(spark, tmp_path):
    table_dir = tmp_path / "two words"
    save_table(spark.range(5), str(table_dir))
    for existing_file in table_dir.glob("*.parquet"):
        existing_file.write_text("deliberately corrupted")
    assert_same_rows(
        append_rows(spark.range(3, 7), str(table_dir)).collect(), zip(range(3, 7))
    )
    assert append_rows(spark.range(0), str(table_dir)).isEmpty()


def test_keyed_table_preserves_upserts_and_deletes_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_deltas=3)
    expected = [(1, 0), (1, 0), (2, 0), (2, 0), (None, 0)]
    table.replace(create_small_dataframe(spark, expected, "id int, n int"))
    changes = [
        (1, False),
        (None, False),
        (1, True),
        (9, True),
        (1, False),
        (None, True),
    ]
    for n, (key, deleted) in enumerate(changes, start=1):
        table.upsert(
            create_small_dataframe(
                spark, [(key, n, deleted)], f"id int, n int, {DELETED} boolean"
            )
        )
        expected = [row for row in expected if row[0] != key] + [(key, n)] * (
            not deleted
        )
        assert_same_rows(
            KeyedTable(spark, str(tmp_path), ["id"]).read().collect(), expected
        )
    assert len(table.superseded()) == len(list(tmp_path.iterdir())) - 1


def test_small_upserts_do_not_rewrite_large_keyed_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_deltas=2)
    expected = dict.fromkeys(range(100), 0)
    table.replace(
        create_small_dataframe(spark, list(expected.items()), "id int, n int")
    )
    for n, (key, deleted) in enumerate(
        [(1, True), (2, False), (2, False), (3, True)], start=1
    ):
        table.upsert(
            create_small_dataframe(
                spark, [(key, n, deleted)], f"id int, n int, {DELETED} boolean"
            )
        )
        expected[key] = n
        if deleted:
            del expected[key]
        assert_same_rows(table.read().collect(), expected.items())
    active_dirs = {str(path) for path in tmp_path.iterdir()} - set(table.superseded())
    assert [path.rpartition("-")[2] for path in sorted(active_dirs)] == [
        "full",
        "merged",
    ]
    assert len(list(tmp_path.glob("*-full"))) == 1


def test_keyed_table_ignores_uncommitted_write(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(1))
    table.upsert(spark.range(5, 6))
    (success_marker,) = tmp_path.glob(f"*-delta/{files.SUCCESS_MARKER}")
    success_marker.unlink()
    assert_same_rows(table.read().collect(), [(0,)])
    table.upsert(spark.range(7, 8))
    assert_same_rows(table.read().collect(), [(0,), (7,)])


def test_exclude_known_ids_keeps_adjacent_unknown_ids(spark, tmp_path):
    known_ids = [None, -(2**63), -65, -1, 0, 63, 63, 64, 10**12, 2**63 - 1]
    unknown_ids = [None, -64, -2, 1, 62, 65, 10**12 + 1, 5 * 10**6]
    saved_ids = save_ids(
        create_small_dataframe(spark, list(zip(known_ids)), "id bigint"),
        "id",
        str(tmp_path),
    )
    incoming_df = create_small_dataframe(
        spark, list(zip(known_ids[1:] + unknown_ids)), "id bigint"
    )
    assert_same_rows(
        exclude_known_ids(incoming_df, "id", saved_ids).collect(), zip(unknown_ids)
    )


def test_accumulate_is_idempotent_per_load(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(
        create_small_dataframe(
            spark, [(1, 10, 0)], f"id int, n bigint, {LOAD_NO} bigint"
        )
    )
    increments_df = create_small_dataframe(
        spark, [(1, 1), (1, 2), (None, 5)], "id int, n bigint"
    )
    for load_no in 1, 1, 2, 2:
        table.accumulate(increments_df, load_no, {"n": F.sum})
    assert_same_rows(table.read().collect(), [(1, 16, 2), (None, 10, 2)])


def test_publish_reloads_when_task_retry_inserts_duplicates(spark, monkeypatch):
    df = create_small_dataframe(
        spark, [(text,) for text in [*EDGE_CASE_STRINGS, None]], "name string"
    )
    write = Database.write
    attempts = [df.union(df.filter("name = ''")), df]
    monkeypatch.setattr(
        Database, "write", lambda self, _, table: write(self, attempts.pop(0), table)
    )
    with open_database(spark) as database:
        assert_same_rows(database.publish(df, "names").collect(), df.collect())
    assert not attempts


def test_outlier_date_does_not_skew_jdbc_read_partitions(spark):
    dates = [date(2024, 1, 1) + timedelta(days=n) for n in range(200)] + [
        date(9024, 1, 1),
        None,
    ]
    df = create_small_dataframe(spark, list(zip(dates)), "day date")
    with open_database(spark) as database:
        published_df = database.publish(df, "days")
    assert_same_rows(published_df.collect(), zip(dates))
    partition_counts = (
        published_df.groupBy(col("_metadata.file_name")).count().collect()
    )
    assert (
        len(partition_counts) == database.connections
        and max(row["count"] for row in partition_counts) < 60
    )


def test_embedded_database_does_not_leak_system_properties(spark):
    with open_database(spark):
        durability_expr = "java_method('java.lang.System', 'getProperty', 'derby.system.durability', '')"
        assert spark.range(1).selectExpr(durability_expr).first()[0] == ""


def test_publish_fails_if_database_alters_a_value(spark, monkeypatch):
    def write_trimmed(self, df, table, write=Database.write):
        write(self, df.withColumn("name", rtrim("name")), table)

    monkeypatch.setattr(Database, "write", write_trimmed)
    with open_database(spark) as database, pytest.raises(
        LoadMismatchError, match="names"
    ):
        database.publish(
            create_small_dataframe(spark, [("padded ",)], "name string"), "names"
        )


def test_explicit_jdbc_properties_override_bulk_load_defaults():
    options = Database("jdbc:mysql://db/retail", {"useCursorFetch": "false"}).options
    assert options == {"rewriteBatchedStatements": "true", "useCursorFetch": "false"}


def test_database_repr_hides_credentials():
    # Dummy credentials.
    assert "hunter" not in repr(
        Database("jdbc:x://h/db?password=hunter", {"password": "hunter"})
    )


def test_cluster_requires_checkpoint_dir_and_database_url():
    cluster_spark = Mock(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None), conf={}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_spark)
    with pytest.raises(
        RuntimeError, match="spark.tillroll.database.url"
    ), open_database(cluster_spark):
        pass


def test_shared_folder_does_not_nest_across_runs(spark):
    depth = get_shared_folder(spark).count("/")
    with disposable_scratch(spark):
        assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)
    assert get_shared_folder(spark).count("/") == depth


def test_read_json_treats_truncated_file_as_missing(spark, tmp_path):
    files.write_json(spark, str(tmp_path / "whole.json"), {"q1": 0.1})
    (tmp_path / "cut.json").write_text('{"q1": 0')
    results = [
        files.read_json(spark, f"{tmp_path}/{name}.json")
        for name in ("whole", "cut", "none")
    ]
    assert results == [{"q1": 0.1}, None, None]
