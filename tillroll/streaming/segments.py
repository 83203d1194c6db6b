"""Update customer segments incrementally as new order lines arrive.

Each segment is stored as a member count and exact feature sums, so a batch only has to subtract its
customers' old feature vectors and add their new ones. Recency is encoded by the last order date: a
new day shifts all recencies equally, so no feature vector has to change.
"""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, unix_date

from tillroll.functions.strategy import marketing_strategy
from tillroll.operators import kmeans
from tillroll.operators.joins import Lookup
from tillroll.operators.scaling import Scaler
from tillroll.plans.customers.model import SEGMENTS, Population
from tillroll.plans.customers.rfm import (
    TOTALS_AGGREGATORS,
    RFM_METRICS,
    customer_totals,
    latest,
    select_rfm_output,
    with_rfm_metrics,
)
from tillroll.scratch import materialize, new_scratch_folder
from tillroll.sources import files
from tillroll.sources.keyed import KeyedTable
from tillroll.sources.known_ids import save_ids, exclude_known_ids
from tillroll.sources.tables import read_table, save_once, stream_table
from tillroll.streaming.feed import unique_lines
from tillroll.streaming.runner import for_each_batch

STORED_COLUMNS = ["customer_id", *TOTALS_AGGREGATORS, "segment"]


@dataclass(frozen=True)
class Segments:
    """Segment state as of load ``load_no``, with the fitted standard ``deviations`` of the metrics.

    Each entry in ``sums`` holds a segment's size followed by its RFM metric sums, scaled by 100.
    Recency is relative to the Unix epoch and is therefore negative. An empty segment keeps its
    last centroid in ``centres``, so customers can still be assigned to it.
    """

    load_no: int
    deviations: list[float]
    sums: list[list[int]]
    centres: list[list[float]]

    def moved_by(self, features_df: DataFrame, sign: Column) -> "Segments":
        """Return a copy with ``features_df`` added, or subtracted where ``sign`` is -1."""
        scaled_metrics = [
            (col(name) * 100 * sign).try_cast("decimal(38,0)") for name in RFM_METRICS
        ]
        by_segment = features_df.filter("segment IS NOT NULL").groupBy("segment")
        sums = list(self.sums)
        centroids = list(self.centres)
        for segment, *deltas in by_segment.agg(
            *map(F.sum, [sign, *scaled_metrics])
        ).collect():
            sums[segment] = [
                current + int(delta or 0)
                for current, delta in zip(sums[segment], deltas)
            ]
            size, *totals = sums[segment]
            if size:
                centroids[segment] = [total / (100 * size) for total in totals]
        return replace(self, sums=sums, centres=centroids)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the state, alternating between two files so a failed write leaves one intact."""
        files.write_json(
            spark, f"{folder}/segments-{self.load_no % 2}.json", asdict(self)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Segments | None":
        """Load the latest state saved in ``folder``, or return None if there is none."""
        payloads = [
            files.read_json(spark, f"{folder}/segments-{slot}.json")
            for slot in range(2)
        ]
        states = [cls(**fields) for fields in payloads if fields]
        return max(states, key=lambda segments: segments.load_no, default=None)


def maintain_segments(
    feed_df: DataFrame, folder: str, history_df: DataFrame
) -> DataFrame:
    """Maintain the RFM metrics, segment, centroid and strategy of customers with an order date.

    The first run saves the row IDs and customer totals of ``history_df`` and fits the model; the
    history isn't read again. Each batch adds its new lines to the totals and reassigns only the
    affected customers. Each centroid is always the mean of its members. The fitted scaling stays
    fixed, so segment IDs and their meaning are stable. The model is only refitted while there are
    too few distinct customers to form all segments.
    """
    spark = feed_df.sparkSession
    customers = KeyedTable(spark, f"{folder}/table", ["customer_id"])
    known_ids_df = save_ids(history_df, "row_id", f"{folder}/history_ids")
    if Segments.load(spark, folder) is None:
        _fit_segments(customers, customer_totals(history_df), load_no=0).save(
            spark, folder
        )

    def process_batch(batch_df: DataFrame, load_no: int) -> None:
        lines_df = materialize(batch_df)
        segments = Segments.load(spark, folder)
        if segments.load_no >= load_no:
            return
        # Record the changes in a write-ahead log, so a replay applies exactly the same ones.
        wal_path = f"{folder}/moves/{load_no}"
        if not files.is_write_complete(spark, wal_path):
            increments_df = customer_totals(
                exclude_known_ids(lines_df, "row_id", known_ids_df)
            )
            save_once(
                _plan_segment_changes(segments, customers.read(), increments_df),
                wal_path,
            )
        changes_df = spark.read.parquet(wal_path)
        customers.upsert(changes_df.filter("sign = 1").select(STORED_COLUMNS))
        if len(segments.centres) < SEGMENTS:
            segments = _fit_segments(customers, customers.read(), load_no)
        else:
            segments = replace(
                segments.moved_by(_build_customer_features(changes_df), col("sign")),
                load_no=load_no,
            )
        segments.save(spark, folder)

    for_each_batch(
        unique_lines(feed_df, "customer_id", "order_date", "sales"),
        folder,
        process_batch,
    )
    return _join_centres(customers.read(), Segments.load(spark, folder))


def _fit_segments(
    customers: KeyedTable, totals_df: DataFrame, load_no: int
) -> Segments:
    """Fit segments on ``totals_df`` and overwrite ``customers`` with the assignments."""
    totals_df = materialize(totals_df.drop("segment"))
    model = Population.of(
        _build_customer_features(totals_df).select("customer_id", *RFM_METRICS)
    ).fit()
    customers.replace(
        _union_unassigned(model.assign(_build_customer_features(totals_df)), totals_df)
    )
    centroids = [
        list(model.scaler.unscale(model.centres[n])) for n in range(len(model.centres))
    ]
    zero_sums = [[0] * (1 + len(RFM_METRICS))] * len(centroids)
    empty_segments = Segments(
        load_no, list(model.scaler.deviations), zero_sums, centroids
    )
    return empty_segments.moved_by(_build_customer_features(customers.read()), lit(1))


def _plan_segment_changes(
    segments: Segments, customers_df: DataFrame, increments: DataFrame
) -> DataFrame:
    """Return the old (``sign`` -1) and new (``sign`` 1) rows of the customers in ``increments``."""
    increments = Lookup(increments, ["customer_id"])
    before_df = materialize(increments.join(customers_df, "left_semi", hot_keys=[]))
    by_customer = (
        before_df.drop("segment").unionByName(increments.table).groupBy("customer_id")
    )
    after_df = materialize(
        by_customer.agg(
            *[
                agg_func(name).alias(name)
                for name, agg_func in TOTALS_AGGREGATORS.items()
            ]
        )
    )

    # Use a centroid as the origin to keep z-scores small enough to be averaged exactly.
    origin = segments.centres[0] if segments.centres else [0.0] * len(RFM_METRICS)
    scaler = Scaler(RFM_METRICS, tuple(origin), tuple(segments.deviations))
    scaled_df = scaler.transform(_build_customer_features(after_df))
    centroids = dict(enumerate(map(scaler.scale, segments.centres)))
    if centroids:
        unaffected = segments.moved_by(_build_customer_features(before_df), lit(-1))
        unaffected_stats = {
            segment: kmeans.Mass(size, scaler.scale(unaffected.centres[segment]))
            for segment, (size, *_) in enumerate(unaffected.sums)
            if size
        }
        centroids = kmeans.settle(
            scaled_df, scaler.outputs, centroids, unaffected_stats
        )
    assigned_df = scaled_df.withColumn(
        "segment", kmeans.nearest(scaler.outputs, centroids)["cluster"]
    )
    upserts_df = _union_unassigned(assigned_df, after_df).withColumn("sign", lit(1))
    return upserts_df.unionByName(before_df.withColumn("sign", lit(-1)))


def _build_customer_features(totals_df: DataFrame) -> DataFrame:
    """Compute RFM metrics as of the Unix epoch for customers with an order date."""
    return with_rfm_metrics(
        totals_df.filter("last_order_date IS NOT NULL"), expr("DATE '1970-01-01'")
    )


def _union_unassigned(assigned_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Union the assigned customers with the totals that lack a customer ID or an order date."""
    unassigned_df = totals_df.filter("customer_id IS NULL OR last_order_date IS NULL")
    return assigned_df.select(STORED_COLUMNS).unionByName(
        unassigned_df, allowMissingColumns=True
    )


def _join_centres(customers_df: DataFrame, segments: Segments) -> DataFrame:
    as_of_date = latest(customers_df, "last_order_date")
    centroid = get(lit(segments.centres).cast("array<array<double>>"), "segment")
    centroid_cols = {
        f"centre_{name}": centroid[axis] for axis, name in enumerate(RFM_METRICS)
    }
    centroid_cols["centre_recency"] += unix_date(as_of_date)
    assigned_df = with_rfm_metrics(
        customers_df.filter("segment IS NOT NULL"), as_of_date
    ).withColumns(centroid_cols)
    assigned_df = assigned_df.withColumn(
        "strategy", marketing_strategy("centre_recency", "centre_frequency")
    )
    return select_rfm_output(assigned_df, "segment", *centroid_cols, "strategy")


def stream_segment_updates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit four customer segments on the order history and update their centroids from the feed."""
    folder = folder or new_scratch_folder(spark, "live-segments")
    feed_df = stream_table(spark, data_dir, "order_feed")
    history_df = read_table(spark, data_dir, "order_history")
    return maintain_segments(feed_df, folder, history_df)
