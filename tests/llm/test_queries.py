"""Tests for the LLM queries, run against the sample tables."""

from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tillroll.catalog import expected_sql
from tillroll.llm import queries
from tillroll.sources.tables import table_path


@pytest.fixture(scope="module")
def table(sample_data):
    """Return a function that loads a sample table's rows, keyed by the first column."""

    def load_rows(name):
        rows = pq.read_table(table_path(sample_data, name)).to_pylist()
        return {next(iter(row.values())): row for row in rows}

    return load_rows


def test_common_lines_match_reference_sql(spark, sample_data):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample_data, "documents")).create_view(
            "documents"
        )
        expected = connection.execute(expected_sql(queries.common_lines)).fetchall()
    assert_same_rows(queries.common_lines(spark, sample_data).collect(), expected)


def test_language_detection_is_accurate_on_held_out_documents(
    spark, sample_data, table
):
    rows = queries.document_languages(spark, sample_data).filter("held_out").collect()
    documents = table("documents")
    assert len(rows) > len(documents) / 5
    assert sum(
        row.lang_pred == documents[row.doc_id]["lang"] for row in rows
    ) > 0.98 * len(rows)


def test_quality_predictions_match_labels(spark, sample_data, table):
    predictions = dict(
        queries.document_quality(spark, sample_data).select("doc_id", "kept").collect()
    )
    matches = [
        predictions[doc_id] == label["quality"]
        for doc_id, label in table("labels").items()
    ]
    assert sum(matches) > 0.95 * len(matches)


def test_documents_containing_benchmark_items_are_flagged(spark, sample_data, table):
    benchmark_texts = [item["text"] for item in table("benchmark").values()]
    contaminated_ids = {
        doc_id
        for doc_id, row in table("documents").items()
        if any(text in row["text"] for text in benchmark_texts)
    }
    flagged_rows = (
        queries.benchmark_overlaps(spark, sample_data).filter("contaminated").collect()
    )
    assert contaminated_ids and contaminated_ids <= {row.doc_id for row in flagged_rows}


def test_high_confidence_pii_spans_are_counted_and_hashed(spark, sample_data, table):
    documents = table("documents")
    for row in queries.personal_data_spans(spark, sample_data).collect():
        spans = brute_force.find_certain_spans(documents[row.doc_id]["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert sum(row[1:5]) == len(spans) and set(serialized_spans) <= set(
            row.spans.split(",")
        )
