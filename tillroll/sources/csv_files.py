"""Batch and streaming readers, line parsers and a writer for the order CSV format.

Fields are comma-delimited and may be enclosed in double quotes, with embedded quotes doubled.
Backslashes are literal. Input records are never multiline, so an unclosed quoted field ends at the
end of the line. Line endings are LF or CRLF. Lines containing only spaces are treated as blank and
skipped.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    expr,
    format_string,
    from_csv,
    lit,
    lower,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

from tillroll.functions.columns import ColumnOrName, column
from tillroll.functions.parsing import (
    parse_double,
    type_name_for_rank,
    infer_type_rank,
    parse_integer,
)
from tillroll.sources.schemas import (
    ORDER_COLUMNS,
    ORDER_FIELDS,
    ORDER_HEADER,
    RAW_TYPES,
    to_ddl,
    working_name,
)
from tillroll.sources.tables import UNLIMITED_FILE_AGE_OPTIONS, BYTES_PER_BATCH

# The double quote is both the quote character and the escape character.
QUOTE_OPTIONS = {"quote": '"', "escape": '"'}
CSV_READ_OPTIONS = QUOTE_OPTIONS | {"header": "true", "recursiveFileLookup": "true"}
TEXT_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
CSV_EXPORT_OPTIONS = QUOTE_OPTIONS | {
    "header": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches from a quote at the start of a field through its closing quote or the end of the line.
QUOTED_FIELD_PATTERN = r'"(?<![^,]")(?:[^"]++|"")*+"?'

# Exported values may contain newlines, so the files are not splittable and must stay small.
RECORDS_PER_EXPORTED_FILE = 500_000


def has_unclosed_quote(line: ColumnOrName) -> Column:
    """Return whether a line contains an odd number of double quotes."""
    line = column(line)
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def field_count(line: ColumnOrName) -> Column:
    """Count the fields in a CSV line."""
    return size(split(regexp_replace(column(line), QUOTED_FIELD_PATTERN, ""), ","))


def split_fields(line: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Parse a CSV line into a struct of string fields.

    Empty and missing fields become null, and extra fields are ignored.
    """
    line = column(line)
    # Spark would parse an opening quote at the end of a line as the field's value.
    ends_with_open_quote = (line.endswith(',"') | (line == '"')) & has_unclosed_quote(
        line
    )
    repaired_line = when(ends_with_open_quote, concat(line, lit('"'))).otherwise(line)
    return from_csv(repaired_line, _string_schema(field_names), QUOTE_OPTIONS)


def cast_numeric_fields(
    df: DataFrame, column_types: Mapping[str, str] = RAW_TYPES
) -> DataFrame:
    """Cast string columns to their numeric ``column_types``. Unparseable values become null."""
    return df.withColumns(
        {
            name: (
                parse_double(name)
                if data_type == "double"
                else parse_integer(name, data_type)
            )
            for name, data_type in column_types.items()
            if name in df.columns and data_type != "string"
        }
    )


def infer_types(df: DataFrame, col_names: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type that fits all values in each of the given string columns."""
    type_exprs = [
        type_name_for_rank(F.max(infer_type_rank(name))) for name in col_names
    ]
    return dict(zip(col_names, df.agg(*type_exprs).first())) if col_names else {}


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Read the header fields from one of the files under ``path``."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path).columns


def read_order_files(
    spark: SparkSession,
    path: str,
    header: Sequence[str] = ORDER_HEADER,
    check_headers: bool = True,
) -> DataFrame:
    """Read all order files under ``path``, normalizing column names and casting numeric fields.

    Fields are mapped to ``header`` by position. Order columns use their declared types; any other
    columns require an extra pass for type inference. If ``check_headers`` is set, the read fails
    on a file whose header does not match.
    """
    lines_df = _extract_file_lines(spark.read.options(**TEXT_READ_OPTIONS).text(path))
    records_df = _parse_records(lines_df, header, check_headers)
    extra_cols = [name for name in records_df.columns if name not in RAW_TYPES]
    return cast_numeric_fields(
        records_df, RAW_TYPES | infer_types(records_df, extra_cols)
    )


def stream_order_files(
    spark: SparkSession,
    path: str,
    file_name: Column,
    header: Sequence[str] = ORDER_HEADER,
    check_headers: bool = True,
) -> DataFrame:
    """Stream records from files arriving under ``path``, adding a ``file_name`` column.

    Extra columns in ``header`` remain strings because later files may contain values of any type.
    If ``check_headers`` is set, the stream fails on a file whose header does not match.
    """
    lines_df = stream_lines(spark, path, file_name.alias("file_name"))
    return cast_numeric_fields(
        _parse_records(lines_df, header, check_headers, "file_name")
    )


def stream_lines(spark: SparkSession, path: str, *metadata_cols: Column) -> DataFrame:
    """Stream non-blank lines from files under ``path`` as ``file_path``, ``line``, ``is_header``.

    ``metadata_cols`` are additional columns derived from ``_metadata``.
    """
    options = {
        **TEXT_READ_OPTIONS,
        **UNLIMITED_FILE_AGE_OPTIONS,
        "maxBytesPerTrigger": BYTES_PER_BATCH,
    }
    return _extract_file_lines(
        spark.readStream.options(**options).text(path), *metadata_cols
    )


def export_orders(lines_df: DataFrame, path: str) -> None:
    """Export order lines losslessly as CSV files, overwriting the folder at ``path``."""
    writer = (
        lines_df.select(*ORDER_COLUMNS)
        .toDF(*ORDER_HEADER)
        .write.options(**CSV_EXPORT_OPTIONS)
    )
    writer = writer.options(
        maxRecordsPerFile=RECORDS_PER_EXPORTED_FILE, dateFormat="dd/MM/yyyy"
    )
    writer.csv(path, mode="overwrite")


def read_exported_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read the order lines written by ``export_orders``. Empty strings are read as null."""
    reader = spark.read.options(**CSV_EXPORT_OPTIONS, multiLine=True, mode="FAILFAST")
    return reader.csv(path, to_ddl(ORDER_FIELDS)).toDF(*ORDER_COLUMNS)


def _string_schema(field_names: Sequence[str]) -> str:
    return to_ddl(dict.fromkeys(field_names, "string"))


def _extract_file_lines(text_df: DataFrame, *metadata_cols: Column) -> DataFrame:
    """Return the non-blank lines of text files, flagging the first in each file as its header.

    Spark's CSV reader drops tab-only lines and treats any carriage return as a line ending. The
    text reader provides no line numbers, but each task reads lines in order, so headers can be
    detected at file boundaries.
    """

    # Nested so that it is pickled by value and executors don't need this package installed.
    def flag_first_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_file_id = 0
        for batch in batches:
            file_ids = np.append(previous_file_id, batch.to_numpy())
            yield pa.array((file_ids[1:] != file_ids[:-1]) & (file_ids[1:] != 0))
            previous_file_id = file_ids[-1]

    line = expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
    )
    # Only a file's first split contains a header, so later splits get the sentinel ID 0.
    file_id = expr(
        "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0)"
    )
    lines_df = text_df.select(
        *metadata_cols, "_metadata.file_path", line, file_id.alias("file")
    )
    lines_df = lines_df.filter("trim(line) != ''")
    # The UDF depends on preceding rows, so mark it nondeterministic to block predicate pushdown.
    is_header_udf = arrow_udf(flag_first_lines, "boolean").asNondeterministic()
    return lines_df.withColumn("is_header", is_header_udf("file")).drop("file")


def _parse_records(
    lines_df: DataFrame, header: Sequence[str], check_headers: bool, *metadata_cols: str
) -> DataFrame:
    """Parse non-header lines into string columns with normalized names."""
    is_record = ~col("is_header")
    if check_headers:
        actual_header = lower(replace("line", lit('"')))
        error_msg = format_string(
            "the header does not conform in %s: %s", "file_path", "line"
        )
        header_matches = actual_header == lower(lit(",".join(header).replace('"', "")))
        is_record = when(is_record | header_matches, is_record).otherwise(
            raise_error(error_msg)
        )
    fields = split_fields("line", list(map(working_name, header))).alias("fields")
    return (
        lines_df.filter(is_record)
        .select(*metadata_cols, fields)
        .select(*metadata_cols, "fields.*")
    )
