"""Tests for product recommendations, date imputation and drift against hand-computed results."""

from datetime import date

import pytest

from tests.compare import assert_same_rows
from tests.tables import make_dataframe
from tillroll.plans.customers.offers import recommend_products
from tillroll.plans.quality.drift import compute_amount_drift
from tillroll.plans.quality.missing import impute_order_dates
from tillroll.sources.tables import create_small_dataframe


def test_recommends_best_seller_not_yet_purchased(spark):
    purchases = [
        ("has all", "Pens", "first", 90.0),
        ("has all", "Pens", "second", 50.0),
        ("has all", "Pens", "third", 10.0),
        ("skipped one", "Pens", "first", 1.0),
        ("skipped one", "Pens", "third", 1.0),
        ("likes pens", "Pens", "third", 3.0),
        ("likes pens", "Desks", "oak", 2.0),
        (None, "Desks", "pine", 500.0),
    ]
    schema = "customer_id string, sub_category string, product_id string, sales double"
    assert_same_rows(
        recommend_products(create_small_dataframe(spark, purchases, schema)).collect(),
        [
            ("has all", "Pens", None, None),
            ("skipped one", "Pens", "second", 2),
            ("likes pens", "Pens", "first", 1),
        ],
    )


def test_imputes_date_from_same_order_with_text_parsing_fallback(spark):
    expected_date = date(2023, 4, 5)
    # Deliberately corrupted dates.
    cases = [
        ("agreeing", "2020-01-01", expected_date, "order"),
        ("agreeing", None, expected_date, "order"),
        ("disagreeing", "n/a", None, None),
        ("disagreeing", "5/4/2023", expected_date, "text"),
        (None, " 2023-04-05 10:30", expected_date, "text"),
        (None, "05/04/23", None, None),
        (None, "04/25/2023", None, None),
    ]
    valid_lines = [
        (order_id, "05/04/2023") for order_id in ("agreeing", "disagreeing", None)
    ]
    lines = [*valid_lines, ("disagreeing", "06/04/2023"), *cases, *cases]
    raw_df = make_dataframe(
        spark,
        "raw_orders",
        [{"order_id": row[0], "order_date": row[1]} for row in lines],
    )
    assert_same_rows(
        impute_order_dates(raw_df).drop("row_id", "sales").collect(), cases
    )


def test_drift_is_zero_for_unchanged_amounts_and_high_after_price_increase(spark):
    amounts = [float(n) for n in range(1, 101)]
    baseline_df = make_dataframe(
        spark, "raw_orders", [{"sales": amount} for amount in amounts + amounts[:50]]
    )
    scaled_rows = [(factor, amount * factor) for factor in (1, 2) for amount in amounts]
    current_df = create_small_dataframe(spark, scaled_rows, "factor int, sales double")
    unchanged, doubled = sorted(
        compute_amount_drift(current_df, baseline_df, "factor").collect()
    )
    assert (unchanged.outlier_share, unchanged.stability_index) == (0, 0)
    assert (
        doubled.outlier_share == pytest.approx(0.25) and doubled.stability_index > 0.25
    )
