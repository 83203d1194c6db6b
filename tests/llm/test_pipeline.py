"""End-to-end tests for the corpus pipeline on synthetic documents."""

from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.texts import documents, generate_text, words
from tillroll.sources import files
from tillroll.sources.tables import save_table, stage, table_path

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_PASSAGE = generate_text("benchmark", 20)

pytestmark = pytest.mark.usefixtures("tokenization_named")


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = documents(
        spark, [(1, BENCHMARK_PASSAGE)], "item_id bigint, text string"
    )
    save_table(benchmark_df, table_path(str(tmp_path), "benchmark"))
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    footer = generate_text("footer", 200)
    long_doc_words = words("long", 3_000)
    texts = {n: f"{generate_text(n)}\n{footer}" for n in range(10)} | {
        20: "12 34",
        21: "αβγ δεζ " * 9,
        # Duplicates document 0 only after the footer is removed.
        30: generate_text(0),
        31: " ".join(long_doc_words),
        32: " ".join(["changed", *long_doc_words[1:]]),
        40: f"{generate_text(40)} {BENCHMARK_PASSAGE.replace(words('benchmark', 9)[-1], 'changed')}",
    }
    rows = [
        (n, text, "soft" if n < 10 else None, "web", len(text))
        for n, text in texts.items()
    ]
    save_table(
        documents(spark, rows, DOCUMENT_SCHEMA), table_path(data_dir, "documents")
    )
    corpus_pipeline.main([data_dir, f"{data_dir}/sequences"])
    sequences = spark.read.parquet(f"{data_dir}/sequences").collect()
    token_counts = Counter()
    for row in sequences:
        token_counts.update(
            dict(zip(row.doc_ids, np.diff([*row.offsets, len(row.ids) // 4])))
        )
    assert set(token_counts) == {*range(10), 31}
    assert all(token_counts[doc_id] < 300 for doc_id in range(10))
    assert max(len(row.ids) for row in sequences) == 4 * 2_048
    report = files.read_json(spark, f"{data_dir}/sequences/{files.REPORT_FILE}")
    piece_count = sum(len(row.doc_ids) for row in sequences)
    assert list(report["rows"].values()) == [16, 14, 14, 12, 11, piece_count]


def test_rerun_recomputes_only_incomplete_or_stale_stages(spark, data_dir, monkeypatch):
    stages = {
        name: Mock(wraps=lambda _, docs, __: docs) for name, _ in corpus_pipeline.STAGES
    }
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(stages.items()))

    def rerun():
        for mock in stages.values():
            mock.reset_mock(side_effect=True)
        tables = corpus_pipeline.run_with_checkpoints(
            spark, data_dir, f"{data_dir}/work"
        )
        return [mock.call_count for mock in stages.values()], tables[
            "best_fit_packing"
        ].collect()

    save_table(documents(spark, [(1, "old")]), table_path(data_dir, "documents"))
    stages["simhash_near_dedup"].side_effect = [
        spark.sql("SELECT int(raise_error('stopped')) n")
    ]
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, f"{data_dir}/work")
    assert rerun() == ([0, 0, 1, 1, 1], [(1, "old")])
    assert rerun() == ([0, 0, 0, 0, 0], [(1, "old")])
    save_table(
        spark.sql("SELECT 2L item_id, 'new' text"), table_path(data_dir, "benchmark")
    )
    assert rerun() == ([0, 0, 0, 1, 1], [(1, "old")])
    save_table(documents(spark, [(1, "new")]), table_path(data_dir, "documents"))
    assert rerun() == ([1, 1, 1, 1, 1], [(1, "new")])


def test_stages_preserve_schema_for_edge_case_rows(
    spark, data_dir, odd_documents, odd_rows
):
    docs = odd_documents.selectExpr("*", "if(doc_id = 4, 'soft', NULL) AS lang")
    expected_dtypes, row_counts = docs.dtypes, []
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, data_dir), name)
        assert docs.dtypes == expected_dtypes
        row_counts.append(docs.count())
    assert row_counts == ([8, 8, 4, 4] if odd_rows else [0] * 4)
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert pieces_df.filter("piece = 0").count() == row_counts[-1]
