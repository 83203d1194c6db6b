"""Report missing and unparseable values, and impute postal codes and order dates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, isnull, lit, when

from tillroll.functions.columns import all_of, column
from tillroll.functions.parsing import parse_day_first_date, parse_lenient_date
from tillroll.operators.cleaning import fill_missing, median, parse_dates, unique_rows
from tillroll.operators.joins import Lookup
from tillroll.operators.profiling import summarize
from tillroll.operators.ranking import first_per_group
from tillroll.scratch import materialize
from tillroll.sources.schemas import DATE_COLUMNS
from tillroll.sources.tables import read_table, stage

CITY_KEY = ["country", "state", "city"]


def with_date_status(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse both date columns and add a ``<name>_status`` for each: ok, missing or unreadable."""
    flagged = raw.withColumns({f"{name}_status": isnull(name) for name in DATE_COLUMNS})
    statuses = {
        f"{name}_status": when(col(f"{name}_status"), "missing")
        .when(isnull(name), "unreadable")
        .otherwise("ok")
        for name in DATE_COLUMNS
    }
    return parse_dates(flagged, DATE_COLUMNS, strict).withColumns(statuses)


def count_nulls_before_after_fill(
    deduped: DataFrame, has_postal_codes: bool
) -> DataFrame:
    """Count nulls per column before and after the postal code fill, in one pass.

    ``nulls_before`` is counted with both dates parsed. ``nulls_after`` reflects the input to outlier
    removal, where the ship date is still a raw string. ``has_postal_codes`` indicates whether any
    postal code was available to compute the median from.
    """
    measures = {}
    for name in deduped.columns:
        before = count_if(_parsed_column(name).isNull())
        after = count_if(column(name).isNull()) if name == "ship_date" else before
        if name == "postal_code" and has_postal_codes:
            after = lit(0)
        measures[name] = {"nulls_before": before, "nulls_after": after}
    return summarize(deduped, measures)


def count_missing(raw: DataFrame) -> DataFrame:
    """Apply ``count_nulls_before_after_fill`` to an extract that is not yet deduplicated.

    Complete rows don't affect the counts, so only the few incomplete rows are shuffled for
    deduplication.
    """
    is_complete = all_of(_parsed_column(name).isNotNull() for name in raw.columns)
    has_postal_codes = not raw.filter("postal_code IS NOT NULL").isEmpty()
    return count_nulls_before_after_fill(
        raw.filter(~is_complete).distinct(), has_postal_codes
    )


def impute_postal_codes_with_median(raw: DataFrame) -> DataFrame:
    """Deduplicate, fill missing postal codes with the median and add a ``was_filled`` flag."""
    deduped = stage(raw.distinct(), "unique-lines")
    median_code = median(deduped, "postal_code")
    was_filled = isnull("postal_code") & lit(median_code is not None)
    return fill_missing(
        deduped.withColumn("was_filled", was_filled), "postal_code", median_code
    )


def impute_postal_codes_by_city(raw: DataFrame) -> DataFrame:
    """Return an imputed postal code for each deduplicated row that is missing one.

    Uses the city's most frequent code, falling back to the overall median.
    """
    with_code = unique_rows(
        raw.filter("postal_code IS NOT NULL"), [*CITY_KEY, "postal_code"]
    )
    counts = materialize(with_code.groupBy(*CITY_KEY, "postal_code").count())
    modes = first_per_group(
        counts.dropna(), CITY_KEY, [desc("count"), "postal_code"]
    ).drop("count")
    missing_code = unique_rows(raw.filter("postal_code IS NULL"), ["row_id", *CITY_KEY])
    joined = Lookup(modes, CITY_KEY).join(missing_code, "left")
    city_code = col("postal_code")
    median_code = lit(median(counts, "postal_code", weight="count")).cast("int")
    code = coalesce(city_code, median_code)
    source = when(city_code.isNotNull(), "city").when(median_code.isNotNull(), "median")
    return joined.select(
        "row_id", *CITY_KEY, code.alias("postal_code"), source.alias("source")
    )


def impute_order_dates(raw: DataFrame) -> DataFrame:
    """Return an imputed order date and its ``source`` for each deduplicated row without a valid one.

    Prefers the date shared by all parseable lines of the same order (``order``), then falls back to
    lenient parsing of the row's own date string (``text``). Both columns are null if neither works.
    """
    parsed_date = parse_day_first_date("order_date")
    undated = unique_rows(
        raw.filter(parsed_date.isNull()), ["row_id", "order_id", "order_date", "sales"]
    )
    undated = materialize(undated.withColumnRenamed("order_date", "date_text"))
    affected_orders = Lookup(
        undated.select("order_id").dropna().distinct(), ["order_id"]
    )
    dates = affected_orders.join(
        raw.select("order_id", parsed_date.alias("day")), "left_semi"
    )
    shared_date = when(F.min("day") == F.max("day"), F.min("day"))
    date_lookup = Lookup(
        dates.groupBy("order_id").agg(shared_date.alias("agreed")), ["order_id"]
    )

    from_order = col("agreed")
    from_text = parse_lenient_date("date_text")
    source = when(from_order.isNotNull(), "order").when(from_text.isNotNull(), "text")
    imputed_cols = {"order_date": coalesce(from_order, from_text), "source": source}
    return date_lookup.join(undated, "left").withColumns(imputed_cols).drop("agreed")


def _parsed_column(name: str) -> Column:
    return parse_day_first_date(name) if name in DATE_COLUMNS else column(name)


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw extract's order and ship dates, distinguishing missing from unparseable."""
    parsed = with_date_status(read_table(spark, data_dir, "raw_orders"))
    return parsed.select(
        "row_id", *DATE_COLUMNS, "order_date_status", "ship_date_status"
    )


def missing_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column of the raw extract, before and after the postal code fill."""
    return count_missing(read_table(spark, data_dir, "raw_orders"))


def fill_postal_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw extract and fill missing postal codes with the exact median code."""
    return impute_postal_codes_with_median(read_table(spark, data_dir, "raw_orders"))


def fill_postal_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing postal codes by city so that sales are attributed to the right location."""
    return impute_postal_codes_by_city(read_table(spark, data_dir, "raw_orders"))


def recover_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute dates for raw lines that cleaning leaves undated and monthly reports therefore omit."""
    return impute_order_dates(read_table(spark, data_dir, "raw_orders"))
