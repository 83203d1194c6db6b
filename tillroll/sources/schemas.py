"""Order line schemas and the column naming conventions for files and tables."""

from collections.abc import Iterable, Mapping

from tillroll.functions.columns import quote_identifier

# Order file header fields and the types they are read as. Dates arrive as strings.
ORDER_FIELDS = {
    "Row ID": "bigint",
    "Order ID": "string",
    "Order Date": "string",
    "Ship Date": "string",
    "Customer ID": "string",
    "Customer Name": "string",
    "Segment": "string",
    "Country": "string",
    "City": "string",
    "State": "string",
    "Postal Code": "int",
    "Region": "string",
    "Product ID": "string",
    "Category": "string",
    "Sub-Category": "string",
    "Product Name": "string",
    "Sales": "double",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def stored_name(header_field: str) -> str:
    """Return a field's column name in the cleaned table: ``Order ID`` becomes ``Order_ID``."""
    return header_field.replace(" ", "_")


def working_name(name: str) -> str:
    """Normalize a column name to snake_case: ``Sub-Category`` becomes ``sub_category``."""
    return stored_name(name).replace("-", "_").lower()


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` unless the normalized ``columns`` include all ``required``."""
    present = set(map(working_name, columns))
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")


def require_order_columns(columns: Iterable[str], source: str) -> None:
    """Validate that ``columns`` includes every order column; only ``row_id`` is optional."""
    require_columns(["row_id", *columns], ORDER_COLUMNS, source)


def to_ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in types.items()
    )


ORDER_HEADER = tuple(ORDER_FIELDS)
RAW_TYPES = {
    working_name(field): data_type for field, data_type in ORDER_FIELDS.items()
}
CLEANED_TYPES = RAW_TYPES | {"order_date": "date"}
ORDER_COLUMNS = tuple(RAW_TYPES)
DATE_COLUMNS = ("order_date", "ship_date")

# Schemas of the standard tables in a data directory.
TABLE_TYPES = {
    "order_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "raw_orders": RAW_TYPES,
    "order_history": CLEANED_TYPES,
    "order_feed": RAW_TYPES | {"sent_at": "timestamp_ntz"},
    "order_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_type": "string",
        **CLEANED_TYPES,
    },
}
# Tables in which the row_id column is optional.
TABLES_WITHOUT_ROW_IDS = ("raw_orders", "order_history")
