"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. All stages but the last preserve the columns of ``docs``,
regardless of their names. Texts are never truncated, and empty input produces empty output.

Run ``python corpus_pipeline.py DATA_DIR OUTPUT`` to write the packed sequences. With
``--work-dir``, each stage's output is checkpointed so that a later run can resume from it.
"""

import hashlib
import uuid
from argparse import ArgumentParser
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.corpus import read_documents
from tillroll.llm.decontamination import decontaminate
from tillroll.llm.language import fit_language_model, filter_by_language_score
from tillroll.llm.line_dedup import without_common_lines
from tillroll.llm.packing import assemble_sequences, pack_documents
from tillroll.llm.queries import PACKING_TOKENIZER
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.llm.tokenizing import Tokenization
from tillroll.scratch import disposable_scratch, new_scratch_folder
from tillroll.session import build_session, tune_shuffle_partitions
from tillroll.sources import files
from tillroll.sources.tables import stage, table_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the languages learned from the ``lang`` labels.

    Texts that are null, contain no letters or are mostly in an unknown script are dropped. A null
    label or id does not affect scoring, and duplicate rows are either all kept or all dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more rows from every text, and update ``n_chars``.

    No rows are dropped, even if the id is null or duplicated or no text remains. Null texts become
    empty strings.
    """
    return without_common_lines(docs, min_documents=10)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of near duplicates.

    Null and empty texts form a single cluster, as do exact duplicates of a row.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a passage with the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept. Each row is evaluated on its own text, regardless of its id.
    """
    return decontaminate(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences; return one row per piece with its position and ids.

    A null or empty text yields only the end-of-text token. Document ids may be null or duplicated;
    other columns are ignored.
    """
    return pack_documents(docs, Tokenization.named(PACKING_TOKENIZER), capacity=2_048)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(
    spark: SparkSession, data_dir: str, work_dir: str
) -> dict[str, DataFrame]:
    """Like ``run``, but checkpoint each stage in ``work_dir`` and return the outputs by stage name.

    A completed stage records its inputs in a manifest and is skipped while they are unchanged. An
    interrupted run therefore resumes where it stopped, and a new benchmark reruns only the last two
    stages. Each attempt writes to a new directory; older ones are not cleaned up.
    """
    docs = read_documents(spark, data_dir)
    fingerprints = _fingerprint_external_inputs(spark, data_dir)
    tables, upstream_table = {}, None
    for name, transform in STAGES:
        inputs = [upstream_table, fingerprints.get(name)]
        manifest_path = f"{work_dir}/{name}.json"
        manifest = files.read_json(spark, manifest_path) or {}
        if manifest.get("reads") != inputs or not files.exists(
            spark, f"{work_dir}/{manifest['table']}"
        ):
            manifest = {"reads": inputs, "table": f"{name}-{uuid.uuid4().hex}"}
            transform(spark, docs, data_dir).write.parquet(
                f"{work_dir}/{manifest['table']}"
            )
            files.write_json(spark, manifest_path, manifest)
        upstream_table = manifest["table"]
        docs = tables[name] = spark.read.parquet(f"{work_dir}/{upstream_table}")
    return tables


def main(arguments: Sequence[str] | None = None) -> None:
    """Convert the documents in a data directory into a Parquet table of training sequences."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--work-dir", help="a shared folder to keep the stages in and resume from"
    )
    args = parser.parse_args(arguments)
    spark = build_session()
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    tune_shuffle_partitions(
        spark, files.total_bytes(spark, table_path(args.data_dir, "documents"))
    )
    with disposable_scratch(spark):
        work_dir = args.work_dir or new_scratch_folder(spark, "stages")
        tables = run_with_checkpoints(spark, args.data_dir, work_dir)
        assemble_sequences(tables["best_fit_packing"]).write.parquet(args.output)
        tables = {"documents": read_documents(spark, args.data_dir), **tables}
        row_counts = {name: df.count() for name, df in tables.items()}
        files.save_report(spark, args.output, {"rows": row_counts})


def _fingerprint_external_inputs(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Map stage names to a fingerprint of their inputs other than the upstream stage's output."""
    tokenizer_path = Path(Tokenization.named(PACKING_TOKENIZER).file)
    return {
        "language_id": files.fingerprint(spark, table_path(data_dir, "documents")),
        "benchmark_decontamination": files.fingerprint(
            spark, table_path(data_dir, "benchmark")
        ),
        "best_fit_packing": hashlib.sha256(tokenizer_path.read_bytes()).hexdigest(),
    }


if __name__ == "__main__":
    main()
