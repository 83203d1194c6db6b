"""Core queries prune columns and reduce order line data before any shuffle."""

from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from tests.plans import assert_scalable_plan, plan_operators, physical_plan
from tillroll.plans.customers.rfm import rfm_values
from tillroll.plans.profile.exact import fact_profile_missing
from tillroll.plans.quality.duplicates import duplicate_report
from tillroll.plans.star.schema import dim_customer
from tillroll.scratch import materialize
from tillroll.sources.tables import read_table


def test_rfm_metrics_match_self_join_without_joining(spark, messy_data):
    lines_df = read_table(spark, messy_data, "order_history")
    grouped_pairs = lines_df.join(
        lines_df.select("customer_id"), "customer_id"
    ).groupBy("customer_id")
    expected = sorted(grouped_pairs.agg(count("*"), F.sum("sales")).collect())
    result_df = rfm_values(spark, messy_data).drop("recency")
    assert not [name for name in plan_operators(result_df) if "Join" in name]
    assert sorted(result_df.collect()) == [
        (*row[:2], pytest.approx(row[2])) for row in expected
    ]


def test_duplicate_report_does_not_shuffle_text_columns(spark, sample_data):
    plan_nodes = physical_plan(duplicate_report(spark, sample_data)).split("\n\n")
    exchanges = [node for node in plan_nodes if ") Exchange" in node]
    assert exchanges and not any("product_name" in node for node in exchanges)


def test_scalability_check_rejects_unpartitioned_window(spark):
    ranked_df = spark.range(0, 9, 1, 3).select(
        row_number().over(Window.orderBy(-col("id")))
    )
    with pytest.raises(AssertionError):
        assert_scalable_plan(ranked_df)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.glob("**/rdd-*/part-*"))
    df = materialize(spark.range(0, 9, 1, 3))
    assert len(set(checkpoint_dir.glob("**/rdd-*/part-*")) - files_before) == 3
    assert df.count() == 9
