"""Cleaning thresholds that are fitted on one extract and can be applied to any other."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import (
    FENCE_FACTOR,
    QUARTILES,
    Fences,
    fill_missing,
    parse_dates,
    count_deduplicated_values,
)
from tillroll.operators.quantiles import exact_quantiles
from tillroll.sources import files
from tillroll.sources.tables import read_table, stage


@dataclass(frozen=True)
class Thresholds:
    """The exact median postal code and sales quartiles; None if the column had no values.

    An amount is kept if it is within ``fence_factor`` interquartile ranges of the quartiles.
    """

    median_postal_code: float | None
    q1: float | None
    q3: float | None
    fence_factor: float = FENCE_FACTOR

    @classmethod
    def of(
        cls,
        deduped: DataFrame,
        fence_factor: float = FENCE_FACTOR,
        weight: str | None = None,
    ) -> "Thresholds":
        """Fit thresholds on materialized, deduplicated lines or on their value counts."""
        quantiles = exact_quantiles(
            deduped, {"postal_code": [0.5], "sales": QUARTILES}, weight=weight
        )
        return cls(*quantiles["postal_code"], *quantiles["sales"], fence_factor)

    @classmethod
    def of_raw(cls, raw: DataFrame) -> "Thresholds":
        """Fit thresholds on a raw extract after deduplicating it."""
        return cls.of(
            count_deduplicated_values(raw, ["postal_code", "sales"]), weight="count"
        )

    @classmethod
    def stored(cls, path: str, baseline: DataFrame) -> "Thresholds":
        """Load thresholds from ``path``; if absent, fit them on a raw ``baseline`` and save them."""
        saved = files.read_json(baseline.sparkSession, path)
        if saved is not None:
            return cls(**saved)
        thresholds = cls.of_raw(baseline)
        files.write_json(baseline.sparkSession, path, asdict(thresholds))
        return thresholds

    @property
    def fences(self) -> Fences:
        """The outlier fences for sales."""
        return Fences(self.q1, self.q3, self.fence_factor)

    def apply(self, lines: DataFrame) -> DataFrame:
        """Parse the order date, fill missing postal codes and keep the lines within the fences."""
        parsed = parse_dates(lines, ["order_date"])
        filled = fill_missing(parsed, "postal_code", self.median_postal_code)
        return filled.filter(self.fences.keeps("sales"))


def clean_lines(raw: DataFrame) -> DataFrame:
    """Deduplicate an extract and clean it using thresholds fitted on the same rows."""
    deduped = stage(raw.distinct(), "unique-lines")
    return Thresholds.of(deduped).apply(deduped)


def clean_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw extract, parse order dates, fill postal codes and remove outliers."""
    return clean_lines(read_table(spark, data_dir, "raw_orders"))
