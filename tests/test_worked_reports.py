"""Tests for tie-breaking and threshold boundaries in reports, against hand-computed results."""

from datetime import date, timedelta

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.tables import write_tables
from tillroll.plans.customers import bridge, lifecycle, rfm
from tillroll.plans.sales import orders, products, trends
from tillroll.plans.star import audit, versions

LAST_DAY = date(2024, 12, 31)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on the given order history rows; sales defaults to 1."""

    def run_query(query, columns, *lines):
        history = [{"sales": 1.0} | dict(zip(columns.split(), line)) for line in lines]
        return query(spark, write_tables(tmp_path, order_history=history)).collect()

    return run_query


def date_days_ago(days):
    return LAST_DAY - timedelta(days=days)


def month(offset):
    """Return the first day of the month ``offset`` months after January 2021."""
    return date(2021 + offset // 12, offset % 12 + 1, 1)


def test_cohort_retention_includes_months_without_orders(run):
    lines = [
        ("A", month(0)),
        ("B", date(2021, 1, 31)),
        *[("A", month(2))] * 2,
        ("C", month(2)),
    ]
    assert_same_rows(
        run(lifecycle.cohort_retention, "customer_id order_date", *lines, ("D", None)),
        [
            (month(0), 0, 2, 2, 1.0, 2.0),
            (month(0), 1, 2, 0, 0.0, 0.0),
            (month(0), 2, 2, 1, 0.5, 2.0),
            (month(2), 0, 1, 1, 1.0, 1.0),
        ],
    )


def test_repurchase_gaps_use_lower_median_and_count_300_days_as_reactivation(run):
    lines = [("A", date_days_ago(days)) for days in (5, 5, 6, 16, 315, 615)] + [
        ("B", date_days_ago(0))
    ]
    assert_same_rows(
        run(lifecycle.repurchase_gaps, "customer_id order_date", *lines),
        [("A", 5, 152.5, 10, 300, 1, 5), ("B", 1, None, None, None, 0, 0)],
    )


def test_snapshot_includes_quarter_end_and_excludes_later_orders(run):
    lines = ("A", date(2024, 3, 31), 2.0), ("A", date(2024, 7, 1), 3.0)
    assert_same_rows(
        run(lifecycle.rfm_quarter_snapshots, "customer_id order_date sales", *lines),
        [
            ("A", date(2024, 3, 31), 0, 1, 2.0),
            ("A", date(2024, 6, 30), 91, 1, 2.0),
            ("A", date(2024, 9, 30), 91, 2, 5.0),
        ],
    )


def test_strategies_are_compared_exactly_365_days_apart(run):
    order_ages = {
        "gone": [365],
        "grown": [365] * 7 + [0],
        "new": [364],
        "idle": [565, 199],
    }
    lines = [
        (customer_id, date_days_ago(days))
        for customer_id, ages in order_ages.items()
        for days in ages
    ]
    assert_same_rows(
        run(lifecycle.strategy_migration, "customer_id order_date", *lines),
        [
            ("discount", "reactivate", 1, 0.5, 0.0),
            ("discount", "loyalty", 1, 0.5, 1.0),
            ("absent", "reactivate", 1, 1.0, 1.0),
            ("none", "discount", 1, 1.0, 1.0),
        ],
    )


def test_tied_values_share_the_lower_quintile_score(run):
    lines = [
        ("A", date_days_ago(9), 0.3),
        ("B", date_days_ago(9), 0.1),
        ("B", None, 0.2),
        ("C", date_days_ago(5), -1.0),
        ("D", date_days_ago(1), 7.0),
        ("E", date_days_ago(0), 8.0),
    ]
    rows = run(rfm.rfm_quintile_scores, "customer_id order_date sales", *lines)
    rfm_codes = {row.customer_id: row.rfm_code for row in rows}
    assert rfm_codes == {"A": "112", "B": "152", "C": "311", "D": "414", "E": "515"}


def test_reverted_attributes_start_new_scd2_version(run):
    lines = [
        ("A", date_days_ago(9), 1, "Ann"),
        ("A", date_days_ago(8), None, "Unnumbered"),
        ("A", date_days_ago(8), 2, "Ann"),
        ("A", date_days_ago(7), 3, "Ann"),
        ("A", date_days_ago(7), 4, "Zoe"),
        ("A", date_days_ago(7), 4, "ann"),
        ("A", date_days_ago(7), 4, None),
        ("A", date_days_ago(6), 0, "Ann"),
    ]
    assert_same_rows(
        run(
            versions.customer_dim_history,
            "customer_id order_date row_id customer_name",
            *lines,
        ),
        [
            ("A", 1, "Ann", None, date_days_ago(9), date_days_ago(7), False),
            ("A", 2, "Zoe", None, date_days_ago(7), date_days_ago(6), False),
            ("A", 3, "Ann", None, date_days_ago(6), None, True),
        ],
    )


def test_current_product_version_is_chosen_by_date_then_line_count_then_name(run):
    lines = [
        *[("later", "old", date_days_ago(2)), ("later", "undated", None)] * 2,
        ("later", "new", date_days_ago(1)),
        *[("more", name, date_days_ago(1)) for name in "abb"],
        *[("tied", name, None) for name in (None, "a", "B")],
    ]
    assert_same_rows(
        run(versions.product_dim_current, "product_id product_name order_date", *lines),
        [
            ("later", "new", None, None, date_days_ago(1), 3),
            ("more", "b", None, None, date_days_ago(1), 2),
            ("tied", "B", None, None, None, 3),
        ],
    )


def test_renamed_product_is_aggregated_under_current_name(run):
    lines = (
        ("P", "old", date_days_ago(2), 2.0),
        ("P", "new", date_days_ago(1), 3.0),
        (None, "loose", date_days_ago(1), 4.0),
    )
    columns = "product_id product_name order_date sales"
    rows = run(products.sales_by_current_product, columns, *lines)
    assert rows == [(None, "new", 2, 5.0), (None, None, 1, 4.0)]


def test_product_starting_at_abc_threshold_falls_in_next_class(run):
    sales_by_product = {"b": 40.0, "a": 40.0, "c": 15.0, "d": 5.0, "e": 0.0, "f": -9.0}
    assert_same_rows(
        run(
            products.product_abc_classes, "product_id sales", *sales_by_product.items()
        ),
        [
            ("a", 40.0, 1, 0.4, "A"),
            ("b", 40.0, 2, 0.8, "A"),
            ("c", 15.0, 3, 0.95, "B"),
            ("d", 5.0, 4, 1.0, "C"),
            ("e", 0.0, 5, 1.0, "C"),
            ("f", -9.0, 6, 1.0, "C"),
        ],
    )


def least_squares_forecast(sales):
    """Forecast the next 12 months using month-of-year intercepts and a shared linear trend."""
    month_indices = np.arange(len(sales) + 12)
    design_matrix = np.column_stack([np.eye(12)[month_indices % 12], month_indices])
    coefficients, *_ = np.linalg.lstsq(design_matrix[: len(sales)], sales, rcond=None)
    return design_matrix[len(sales) :] @ coefficients


def make_monthly_sales(num_months):
    """Return monthly sales with one empty month, and matching order lines from March 2021 on."""
    sales = np.random.default_rng(num_months).integers(1, 500, num_months).astype(float)
    sales[5] = 0
    return sales, [
        (month(2 + n), amount) for n, amount in enumerate(sales.tolist()) if amount
    ]


@pytest.mark.parametrize("months", [23, 24, 31])
def test_forecast_matches_least_squares_and_requires_24_months(run, months):
    sales, lines = make_monthly_sales(months)
    forecast = enumerate(least_squares_forecast(sales).tolist(), 2 + months)
    expected = [
        (None, None, month(n), amount) for n, amount in forecast if months >= 24
    ]
    assert_same_rows(
        run(trends.monthly_sales_forecast, "order_date sales", *lines), expected
    )


def test_backtest_holds_out_last_12_months(run):
    sales, lines = make_monthly_sales(41)
    forecasts = 0, least_squares_forecast(sales[:-12]), sales[-24:-12]
    errors = [float(np.abs(sales[-12:] - forecast).mean()) for forecast in forecasts]
    rows = run(trends.sales_forecast_backtest, "order_date sales", *lines)
    assert_same_rows(rows, [(None, None, *errors)])


def test_backtest_predicts_zero_for_series_starting_in_holdout_period(run):
    lines = [(month(n), "North", 5.0) for n in range(36)] + [(month(24), "South", 24.0)]
    rows = run(trends.sales_forecast_backtest, "order_date region sales", *lines)
    assert_same_rows(
        rows, [("North", None, 5.0, 0.0, 0.0), ("South", None, 2.0, 2.0, 2.0)]
    )


def test_growth_requires_prior_period_sales_and_ytd_resets_each_year(run):
    lines = (
        (month(0), 4.0),
        (month(1), 0.004),
        (month(11), 2.0),
        (month(12), 6.0),
        (month(13), 3.0),
    )
    rows = run(trends.monthly_sales_growth, "order_date sales", *lines)
    by_month = {row.order_month: row[2:] for row in rows}
    assert len(rows) == 14 and by_month[month(0)] == (4.0, 4.0, None, None)
    assert by_month[month(2)] == (0.0, pytest.approx(4.004), None, None)
    assert by_month[month(12)] == (6.0, 6.0, 3.0, 1.5)
    assert by_month[month(13)] == (3.0, 9.0, 0.5, None)


def test_moving_averages_zero_fill_missing_days_and_require_full_window(run):
    rows = run(
        trends.daily_sales_trend,
        "order_date sales",
        (date_days_ago(27), 28.0),
        (date_days_ago(0), 56.0),
    )
    averages = [row[-2:] for row in sorted(rows, key=lambda row: row.order_date)]
    assert averages == [
        *[(None, None)] * 6,
        (4.0, None),
        *[(0.0, None)] * 20,
        (8.0, 3.0),
    ]


def test_order_value_percentiles_use_nearest_rank(run):
    lines = [(f"O{n}", LAST_DAY, float(n)) for n in range(1, 11)]
    lines += [("O1", LAST_DAY, 0.0), ("O1", month(0), 7.0), (None, LAST_DAY, 99.0)]
    assert_same_rows(
        run(orders.order_value_by_segment, "order_id order_date sales", *lines),
        [
            (2024, None, 10, 1.1, 5.5, 5.0, 9.0, 10.0),
            (2021, None, 1, 1.0, 7.0, 7.0, 7.0, 7.0),
        ],
    )


def test_shipping_delay_stats_exclude_negative_delays_and_invalid_dates(run):
    # Two of the dates are deliberately corrupted.
    ship_dates = [
        "01/01/2021",
        "02/01/2021",
        "04/01/2021",
        "09/01/2021",
        "31/12/2020",
        "5/1/2021",
    ]
    lines = [(month(0), ship_date) for ship_date in ship_dates] + [(month(1), "n/a")]
    assert_same_rows(
        run(orders.shipping_delay_by_region, "order_date ship_date", *lines),
        [
            (None, month(0), 4, 1, 1, 3.0, 1, 8, 8),
            (None, month(1), 0, 0, 1, *[None] * 4),
        ],
    )


AUDIT_TEST_DATA = (
    "customer_id customer_name product_id postal_code city order_date sales",
    ("A", "Ann", "P", 1, "Ames", LAST_DAY, 1.0),
    ("A", None, "P", 1, "Troy", LAST_DAY, 10.0),
    ("B", "Bob", None, 1, "Lima", None, 100.0),
    (None, "Cy", None, 2, "Lima", None, 1000.0),
)


def test_key_check_counts_null_keys_separately(run):
    assert_same_rows(
        run(audit.dim_key_check, *AUDIT_TEST_DATA),
        [
            ("customer", 4, 1, 2, 1, 2),
            ("product", 2, 1, 1, 0, 1),
            ("location", 4, 0, 2, 1, 3),
            ("time", 2, 1, 1, 0, 1),
        ],
    )


def test_fanout_multiplies_across_chained_joins(run):
    assert_same_rows(
        run(audit.join_fanout_audit, *AUDIT_TEST_DATA),
        [
            ("customer", 4, 1111.0, 1, 1000.0, 2, 5, 122.0),
            ("product", 4, 1111.0, 2, 1100.0, 0, 2, 11.0),
            ("location", 4, 1111.0, 0, 0.0, 3, 10, 1333.0),
            ("time", 4, 1111.0, 2, 1100.0, 0, 2, 11.0),
            ("customer_location", 4, 1111.0, 1, 1000.0, 3, 15, 366.0),
        ],
    )


def test_canonical_id_is_chosen_by_line_count_then_sort_order(run):
    customer_ids = ["c1", "c1", " C1", "c2", "C2", "C3", "C 3", None]
    rows = run(audit.split_customer_ids, "customer_id", *zip(customer_ids))
    canonical_ids = {row.customer_id: row.main_id for row in rows}
    assert canonical_ids == {"c1": "c1", " C1": "c1", "c2": "C2", "C2": "C2"}


def test_sales_bridge_assigns_first_matching_movement_per_customer(run):
    yearly_sales = {
        "back": [5.0, None, 6.0],
        "same": [None, 0.3, 0.301],
        "more": [None, -1.0, 0.0],
        "less": [4.0, 3.0, None],
        None: [None, 8.0, None],
    }
    lines = [
        (customer_id, month(12 * year_offset), amount)
        for customer_id, amounts in yearly_sales.items()
        for year_offset, amount in enumerate(amounts)
        if amount is not None
    ]
    assert_same_rows(
        run(bridge.yearly_sales_bridge, "customer_id order_date sales", *lines),
        [
            (2022, "lost", 1, 5.0, 0.0),
            (2022, "new", 2, 0.0, -0.7),
            (2022, "shrunk", 1, 4.0, 3.0),
            (2022, "unknown", 0, 0.0, 8.0),
            (2023, "returned", 1, 0.0, 6.0),
            (2023, "steady", 1, 0.3, 0.301),
            (2023, "grown", 1, -1.0, 0.0),
            (2023, "lost", 1, 3.0, 0.0),
            (2023, "unknown", 0, 8.0, 0.0),
        ],
    )
