"""Utilities for small metadata files on any Hadoop-compatible file system."""

import json
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

# Spark writes this file last; a folder without it is an incomplete write.
SUCCESS_MARKER = "_SUCCESS"
# Writer option that enables the success marker regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Spark ignores files with a leading underscore, so a job's report can live in its table folder.
REPORT_FILE = "_report.json"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if nothing matches ``path``, which may be a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.globStatus(hadoop_path):
        raise FileNotFoundError(f"there is no input at {path}")


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if ``source`` and ``target`` are equal or one contains the other."""
    resolved = (resolve_hadoop_path(spark, path) for path in (source, target))
    source_uri, target_uri = (
        f"{fs.makeQualified(path)}".rstrip("/") + "/" for fs, path in resolved
    )
    if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
        raise ValueError(f"the output {target} overlaps the input {source}")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write ``content`` to ``path`` as JSON, overwriting any existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(content, indent=2).encode())


def save_report(spark: SparkSession, folder: str, report: Any) -> None:
    """Write a job's report as JSON to ``REPORT_FILE`` in ``folder``."""
    write_json(spark, f"{folder}/{REPORT_FILE}", report)


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a JSON file. Return None if it is missing or invalid, e.g. after a partial write."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a digest that changes when a file under ``path`` is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest_expr = bit_xor(xxhash64("path", "length", "modificationTime"))
    file_count, digest = files_df.agg(count("*"), digest_expr).first()
    return f"{file_count}:{digest}"


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files at or under ``path``, which may be a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    matches = file_system.globStatus(hadoop_path) or ()
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URI; PySpark has no public API for it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
