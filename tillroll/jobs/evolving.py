"""Incrementally load CSV files with an evolving schema into one deduplicated table."""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    first,
    get,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.types import StructType

from tillroll.functions.columns import column
from tillroll.operators.joins import Lookup
from tillroll.sources import files
from tillroll.sources.csv_files import cast_numeric_fields, split_fields, stream_lines
from tillroll.sources.keyed import LOAD_NO, KeyedTable
from tillroll.sources.schemas import RAW_TYPES, to_ddl, stored_name, working_name
from tillroll.sources.tables import stage
from tillroll.streaming.runner import for_each_batch

RECORD_COUNT_COL = "_copies"
# If one load has more distinct first lines than this, the files are assumed to lack headers.
MAX_HEADERS = 1_000

_RECORD_HASH_COL = "_record"
_METADATA_COLUMNS = {
    _RECORD_HASH_COL: "binary",
    RECORD_COUNT_COL: "bigint",
    LOAD_NO: "bigint",
}


def load_evolving_files(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Load the unprocessed files under ``source`` into the table in ``folder``.

    Returns the stored table, deduplicated on all columns, with occurrence counts in
    ``RECORD_COUNT_COL``. Each file's header names its columns, in any order; spaces in the names
    are replaced by underscores. New columns extend the schema and are null for existing records,
    without a rewrite. Order columns use their declared types and all others are strings. Unnamed
    fields are ignored.

    Reruns are idempotent, even after an interruption. The table's schema and per-column null
    counts are saved as the folder's report.
    """
    files.require_input(spark, source)
    files.require_disjoint_paths(spark, source, folder)

    def merge_batch(batch_df: DataFrame, load_no: int) -> None:
        df = _read_by_header(
            stage(batch_df, "arrived-lines"), _stored_column_names(spark, folder)
        )
        aggregations = dict.fromkeys(df.columns, first) | {RECORD_COUNT_COL: F.sum}
        keyed_df = df.withColumns(
            {_RECORD_HASH_COL: _record_hash(df), RECORD_COUNT_COL: lit(1)}
        )
        _open_table(spark, folder, df.columns).accumulate(
            keyed_df, load_no, aggregations
        )

    for_each_batch(stream_lines(spark, source), folder, merge_batch)
    names = _stored_column_names(spark, folder)
    stored_df = (
        _open_table(spark, folder, names)
        .read()
        .select(*map(column, names), RECORD_COUNT_COL)
    )
    null_count_exprs = [count_if(column(name).isNull()) for name in names]
    record_count, *null_counts = stored_df.agg(count("*"), *null_count_exprs).first()
    report = {
        "schema": _column_types(names),
        "records": record_count,
        "nulls": dict(zip(names, null_counts)),
    }
    files.save_report(spark, folder, report)
    return stored_df


def _read_by_header(lines_df: DataFrame, existing_columns: Sequence[str]) -> DataFrame:
    """Parse CSV lines by their file's header, returning ``existing_columns`` plus any new ones."""
    headers_df = lines_df.filter("is_header").select(
        "file_path", col("line").alias("header")
    )
    headers = sorted(
        header
        for (header,) in headers_df.select("header").distinct().take(MAX_HEADERS + 1)
    )
    if len(headers) > MAX_HEADERS:
        raise ValueError(
            f"the files begin with more than {MAX_HEADERS} different headers"
        )
    layouts = [
        [stored_name(field) for field in next(csv.reader([header]))]
        for header in headers
    ]
    output_names = {}
    for name in [
        *existing_columns,
        *[name for layout in layouts for name in layout if name.strip("_")],
    ]:
        output_names.setdefault(working_name(name), name)

    layout_index = array_position(lit(headers).cast("array<string>"), col("header")) - 1
    file_layouts_df = headers_df.select(
        "file_path", layout_index.cast("int").alias("layout")
    )
    max_fields = max(map(len, layouts), default=1)
    fields = split_fields("line", [f"_{index}" for index in range(max_fields)]).alias(
        "fields"
    )
    records_df = Lookup(file_layouts_df, ["file_path"]).join(
        lines_df.filter("NOT is_header")
    )
    split_df = records_df.select("layout", fields).selectExpr(
        "layout", "array(fields.*) AS fields"
    )

    def extract_field(key: str) -> Column:
        normalized_layouts = [list(map(working_name, layout)) for layout in layouts]
        positions = [
            keys.index(key) if key in keys else -1 for keys in normalized_layouts
        ]
        return get("fields", get(lit(positions).cast("array<int>"), "layout"))

    aligned_df = split_df.select(
        [extract_field(key).alias(name) for key, name in output_names.items()]
    )
    return cast_numeric_fields(aligned_df, _column_types(aligned_df.columns))


def _record_hash(df: DataFrame) -> Column:
    """Return a record's deduplication key, omitting nulls so it is stable as columns are added."""
    # Adding zero normalizes -0.0 to 0.0.
    values = [
        (column(name) + 0.0 if data_type == "double" else column(name)).alias(name)
        for name, data_type in df.dtypes
    ]
    return unhex(sha2(to_json(struct(*values), {"ignoreNullFields": "true"}), 256))


def _column_types(names: Sequence[str]) -> dict[str, str]:
    return {name: RAW_TYPES.get(working_name(name), "string") for name in names}


def _open_table(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> KeyedTable:
    schema = (
        None
        if names is None
        else StructType.fromDDL(to_ddl(_column_types(names) | _METADATA_COLUMNS))
    )
    return KeyedTable(spark, f"{folder}/table", [_RECORD_HASH_COL], schema)


def _stored_column_names(spark: SparkSession, folder: str) -> list[str]:
    table = _open_table(spark, folder)
    names = table.row_schema().names if table.exists() else []
    return [name for name in names if name not in _METADATA_COLUMNS]
