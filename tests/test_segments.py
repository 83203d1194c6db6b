"""Test customer segmentation and the churn model using brute-force results and holdout accuracy."""

import json
from datetime import date, timedelta
from itertools import groupby, permutations

import numpy as np
import pytest

from tests.clusters import (
    assert_valid_clustering,
    compute_centroids,
    rfm_matrix,
    nearest,
    compute_inertia,
    z_scores,
)
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.tables import make_dataframe, generate_messy_tables, write_tables
from tillroll.plans.customers import diagnostics, lapse, segments
from tillroll.sources.files import REPORT_FILE
from tillroll.sources.tables import read_table

DATED_CUSTOMERS_SQL = """
    SELECT
        customer_id, (SELECT max(order_date) FROM order_history) - max(order_date) AS recency,
        count(*) AS n, round(sum(sales), 6) AS sales
    FROM order_history
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING max(order_date) IS NOT NULL
"""


def fetch_measure_pairs(data_dir):
    sql = f"SELECT customer_id, recency, n * n, n * sales FROM ({DATED_CUSTOMERS_SQL}) ORDER BY 1"
    return fetch_sql_rows(data_dir, sql)


def customer_features_at_cutoff(data_dir, days_back):
    """Map customer IDs to recency, line count and sales at the cutoff, plus a repurchase flag."""
    rows = fetch_sql_rows(
        data_dir,
        f"""
        SELECT
            customer_id, min(age) FILTER (age >= 0), count(*) FILTER (age >= 0) AS n,
            round(sum(sales) FILTER (age >= 0), 6), bool_or(age < 0)
        FROM (
            SELECT *, max(order_date) OVER () - order_date - {days_back} AS age FROM order_history
        )
        WHERE customer_id IS NOT NULL
        GROUP BY customer_id
        HAVING n > 0
        """,
    )
    return {customer_id: values for customer_id, *values in rows}


def make_customers_with_recency(spark, recency_days):
    """Build one order line per customer, dated the given number of days before 2024-12-31."""
    return make_dataframe(
        spark,
        "order_history",
        [
            {
                "customer_id": f"C{i}",
                "state": "Here",
                "order_date": date(2024, 12, 31) - timedelta(days=days),
                "sales": 0.1,
            }
            for i, days in enumerate(recency_days)
        ],
    )


def test_reproducible_segments_match_brute_force_kmeans(spark, data_dir):
    customers = fetch_sql_rows(
        data_dir, f"{DATED_CUSTOMERS_SQL} ORDER BY recency, customer_id"
    )
    labels = []
    if customers:
        points = z_scores(np.log1p(np.maximum([row[1:] for row in customers], 0)))
        labels = 4 * np.arange(len(points)) // len(points)
        for _ in range(20):
            labels, _ = nearest(points, compute_centroids(points, labels))
    expected = [(row[0], int(label)) for row, label in zip(customers, labels)]
    assert_same_rows(
        segments.rfm_segments_reproducible(spark, data_dir).collect(), expected
    )


def test_each_state_is_clustered_independently(spark, data_dir):
    rows = sorted(segments.rfm_segments_by_state(spark, data_dir).collect())
    reference_sql = """
        SELECT
            state, customer_id, (SELECT max(order_date) FROM order_history) - max(order_date),
            count(*), sum(sales)
        FROM order_history
        WHERE state IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY state, customer_id
        HAVING max(order_date) IS NOT NULL
    """
    assert_same_rows([row[:5] for row in rows], fetch_sql_rows(data_dir, reference_sql))
    for _, state_rows in groupby(rows, key=lambda row: row.state):
        state_rows = list(state_rows)
        assert_valid_clustering(
            z_scores(rfm_matrix(state_rows)), [row.segment for row in state_rows]
        )


def test_clustering_is_valid_for_skewed_state_sizes(spark, tmp_path):
    rng = np.random.default_rng(2)
    state_sizes = {"Tiny": 3, "Huge": 21_000}
    lines = [
        {
            "state": state,
            "customer_id": f"C{i}",
            "order_date": date(2024, 12, 31) - timedelta(days=int(rng.integers(900))),
            "sales": round(rng.lognormal(3), 2),
        }
        for state, size in state_sizes.items()
        for i in [*range(size), *rng.integers(size, size=size // 2)]
    ]
    data_dir = write_tables(tmp_path, order_history=lines)
    rows = segments.rfm_segments_by_state(spark, data_dir).collect()
    for state, size in state_sizes.items():
        state_rows = [row for row in rows if row.state == state]
        assert len(state_rows) == size
        assert_valid_clustering(
            z_scores(rfm_matrix(state_rows)), [row.segment for row in state_rows]
        )


def test_k_sweep_reports_converged_fits_with_non_increasing_cost(spark, data_dir):
    rows = sorted(diagnostics.rfm_segment_count_sweep(spark, data_dir).collect())
    features = [row[1:] for row in fetch_measure_pairs(data_dir)]
    k_values = range(2, min(8, len(set(features))) + 1)
    assert [row[:2] for row in rows] == [
        (k, segment) for k in k_values for segment in range(k)
    ]
    total_costs = []
    for _, clusters in groupby(rows, key=lambda row: row.k):
        clusters, points = list(clusters), z_scores(features)
        labels, costs = nearest(points, {row.segment: row[2:5] for row in clusters})
        for row in clusters:
            assert row.customers == (labels == row.segment).sum() > 0
            assert row.cost == pytest.approx(
                costs[labels == row.segment].sum(), abs=1e-6
            )
        assert compute_inertia(points, labels) >= 0.95 * costs.sum()
        total_costs.append(costs.sum())
    assert total_costs == sorted(total_costs, reverse=True)


def test_stability_aligns_five_valid_clusterings(spark, data_dir):
    rows = sorted(diagnostics.rfm_segment_stability(spark, data_dir).collect())
    customers = fetch_measure_pairs(data_dir)
    assert [row.customer_id for row in rows] == [row[0] for row in customers]
    if rows:
        points = z_scores([row[1:] for row in customers])
        runs = np.array([row.segments for row in rows])
        assert runs.shape[1] == 5
        for run in runs.T:
            assert_valid_clustering(points, run.tolist())
            max_matches = max(
                (np.array(perm)[run] == runs[:, 0]).sum()
                for perm in permutations(range(4))
            )
            assert (run == runs[:, 0]).sum() == max_matches
        assert [row.agreement for row in rows] == (runs == runs[:, :1]).mean(
            axis=1
        ).tolist()


def test_segment_scoring_reuses_saved_scaling_and_centroids(spark, data_dir):
    rows = segments.score_with_saved_segments(spark, data_dir).collect()
    previous_rfm, current_rfm = (
        {
            id_: (recency, n * n, n * sales)
            for id_, (recency, n, sales, _) in snapshot.items()
        }
        for snapshot in (
            customer_features_at_cutoff(data_dir, 365),
            customer_features_at_cutoff(data_dir, 0),
        )
    )
    assert_same_rows(
        [row[:4] for row in rows],
        [(id_, *values) for id_, values in current_rfm.items()],
    )
    train_rows = [row for row in rows if row.segment_then is not None]
    assert {row.customer_id for row in train_rows} == set(previous_rfm)
    if train_rows:
        train_rfm = [previous_rfm[row.customer_id] for row in train_rows]
        labels = [r.segment_then for r in train_rows]
        assert_valid_clustering(z_scores(train_rfm), labels)
        expected, _ = nearest(
            z_scores(rfm_matrix(rows), like=train_rfm),
            compute_centroids(z_scores(train_rfm), labels),
        )
        assert (expected == [row.segment_now for row in rows]).mean() >= 0.95


def test_segments_are_null_without_training_data(spark, tmp_path):
    rows = segments.score_with_earlier_model(
        make_customers_with_recency(spark, [0, 364]), str(tmp_path)
    ).collect()
    assert [row[-2:] for row in rows] == [(None, None)] * 2


def test_churn_model_computes_features_at_cutoff(spark, data_dir, tmp_path):
    rows = lapse.customer_lapse_model(spark, data_dir, str(tmp_path)).collect()
    assert json.loads((tmp_path / REPORT_FILE).read_text())["customers"] == len(rows)
    expected = [
        (customer_id, *features, not repurchased)
        for customer_id, (*features, repurchased) in customer_features_at_cutoff(
            data_dir, 300
        ).items()
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert all(0 <= row.lapse_probability <= 1 for row in rows)


def test_churn_model_is_accurate_on_held_out_customers(spark, sample_data):
    scored_df = lapse.predict_churn(read_table(spark, sample_data, "order_history"))
    scored_pdf = scored_df.toPandas()

    def compute_auc(scores):
        score_diffs = (
            scores[scored_pdf.lapsed].to_numpy()[:, None]
            - scores[~scored_pdf.lapsed].to_numpy()
        )
        return (np.sign(score_diffs).mean() + 1) / 2

    auc = compute_auc(scored_pdf.lapse_probability)
    assert auc >= compute_auc(scored_pdf.recency) - 0.03
    assert scored_pdf.lapse_probability.mean() == pytest.approx(
        scored_pdf.lapsed.mean(), abs=0.05
    )
    assert lapse.evaluate_churn_predictions(scored_df).area_under_roc == pytest.approx(
        auc, abs=0.002
    )


def test_own_post_cutoff_orders_do_not_leak_into_churn_probability(spark):
    lines = generate_messy_tables(seed=3)["order_history"]
    before = (
        lapse.predict_churn(make_dataframe(spark, "order_history", lines))
        .where("lapsed")
        .first()
    )
    last_order_date = max(line["order_date"] for line in lines if line["order_date"])
    repurchase = {
        "customer_id": before.customer_id,
        "order_date": last_order_date,
        "sales": 5.0,
    }
    scored_df = lapse.predict_churn(
        make_dataframe(spark, "order_history", [*lines, repurchase])
    )
    after = scored_df.where(scored_df.customer_id == before.customer_id).first()
    assert not after.lapsed
    assert after.lapse_probability == pytest.approx(before.lapse_probability, abs=1e-9)
