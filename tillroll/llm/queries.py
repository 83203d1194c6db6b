"""Queries that run each operator on the full ``documents`` table with its standard parameters.

Texts and IDs are reduced to hashes to keep the results small and easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillroll.llm.corpus import read_documents
from tillroll.llm.decontamination import flag_contamination
from tillroll.llm.language import fit_language_model, identify_languages
from tillroll.llm.line_dedup import drop_common_lines
from tillroll.llm.packing import pack_documents
from tillroll.llm.pii import find_personal_data
from tillroll.llm.pii_spans import CERTAIN_KINDS
from tillroll.llm.quality import METRICS, assess_quality
from tillroll.llm.simhash import near_duplicate_groups
from tillroll.llm.suffix_dedup import remove_repeated_passages
from tillroll.llm.token_store import read_token_store, write_token_store
from tillroll.llm.tokenizing import Tokenization
from tillroll.scratch import new_scratch_folder
from tillroll.sources.tables import table_path

STORE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or near match of a ``benchmark`` passage."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return flag_contamination(read_documents(spark, data_dir), benchmark)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a hash of the certain spans."""
    annotated_docs = find_personal_data(read_documents(spark, data_dir))
    certain_spans = F.filter("spans", lambda span: span.certain)

    def count_certain_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return annotated_docs.select(
        "doc_id",
        *[count_certain_spans(kind).alias(f"n_{kind}") for kind in CERTAIN_KINDS],
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50+ bytes, keeping the first, and report removals per document."""
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    assessed_docs = assess_quality(read_documents(spark, data_dir))
    return assessed_docs.select("doc_id", *METRICS, "base_failed", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_language_model(documents.filter(~is_held_out))
    return identify_languages(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").cast("long").alias("n_spans"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to a token store, then read back their offsets, lengths and checksums."""
    store_dir = new_scratch_folder(spark, "token-store")
    write_token_store(
        read_documents(spark, data_dir), store_dir, Tokenization.named(STORE_TOKENIZER)
    )
    stored_docs = read_token_store(spark, store_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each chunk."""
    tokenization = Tokenization.named(PACKING_TOKENIZER)
    return pack_documents(read_documents(spark, data_dir), tokenization).drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    return near_duplicate_groups(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents and report removals per document."""
    return drop_common_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr("row.doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256")
