"""Churn prediction: identify customers likely to be inactive long enough to need reactivation."""

import logging
import math
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    lit,
    log1p,
    pmod,
    signum,
    xxhash64,
)

from tillroll.functions.strategy import LAPSED_AFTER_DAYS
from tillroll.plans.customers.lifecycle import compute_current_and_prior_totals
from tillroll.plans.customers.rfm import RFM_METRICS, with_rfm_metrics
from tillroll.scratch import materialize, new_scratch_folder
from tillroll.session import run_concurrently
from tillroll.sources.files import save_report
from tillroll.sources.tables import read_table

log = logging.getLogger(__name__)

FOLDS = 5
# Just enough regularization to keep the weights finite when the classes are perfectly separable.
REGULARIZATION = 1e-3
FEATURES = [f"log_{name}" for name in RFM_METRICS]


@dataclass(frozen=True)
class ChurnMetrics:
    """Evaluation metrics for churn predictions. ROC AUC requires both classes to be present."""

    customers: int
    lapsed_share: float | None
    mean_probability: float | None
    brier_score: float | None
    area_under_roc: float | None


def predict_churn(lines: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Return each customer's plain RFM at the cutoff, ``lapsed`` label and churn probability.

    The cutoff is ``LAPSED_AFTER_DAYS`` before the latest order date. Customers are hashed into
    folds by id, and each fold is scored by a logistic regression trained on the other folds to
    avoid label leakage.
    """
    totals = compute_current_and_prior_totals(lines, LAPSED_AFTER_DAYS)
    is_churned = (col("now.lines") == col("then.lines")).alias("lapsed")
    at_cutoff = totals.select("customer_id", is_churned, "then.*").filter("lines > 0")
    customers = with_rfm_metrics(at_cutoff, col("as_of"), paired=False)
    output_cols = "customer_id", *RFM_METRICS, "lapsed"
    features = [
        (signum(m) * log1p(F.abs(m))).alias(f) for m, f in zip(RFM_METRICS, FEATURES)
    ]
    fold = pmod(xxhash64("customer_id"), lit(num_folds)).cast("int").alias("fold")
    customers = materialize(customers.select(*output_cols, *features, fold))

    fit_tasks = {
        n: partial(_fit_log_odds, customers.filter(col("fold") != n))
        for n in range(num_folds)
    }
    log_odds = array(*run_concurrently(lines.sparkSession, fit_tasks).values())[
        col("fold")
    ]
    return customers.select(
        *output_cols, (1 / (1 + exp(-log_odds))).alias("lapse_probability")
    )


def evaluate_churn_predictions(predictions: DataFrame) -> ChurnMetrics:
    """Evaluate the out-of-fold predictions from ``predict_churn``."""
    predictions = predictions.withColumn("outcome", col("lapsed").cast("double"))
    error = col("lapse_probability") - col("outcome")
    means = avg("outcome"), avg("lapse_probability"), avg(error * error)
    customer_count, churn_rate, mean_probability, brier = predictions.agg(
        count("*"), *means
    ).first()
    auc = None
    if customer_count and 0 < churn_rate < 1:
        evaluator_params = {
            "rawPredictionCol": "lapse_probability",
            "labelCol": "outcome",
        }
        auc = BinaryClassificationEvaluator(**evaluator_params).evaluate(predictions)
    return ChurnMetrics(customer_count, churn_rate, mean_probability, brier, auc)


def _fit_log_odds(training: DataFrame) -> Column:
    """Fit the model and return its log-odds; use the smoothed base rate if a class is missing."""
    num_churned, num_retained = training.agg(
        count_if("lapsed"), count_if(~col("lapsed"))
    ).first()
    if not num_churned or not num_retained:
        return lit(math.log((num_churned + 1) / (num_retained + 1)))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        training
    )
    examples = assembled.select("features", col("lapsed").cast("double").alias("label"))
    model = LogisticRegression(regParam=REGULARIZATION).fit(examples)
    weights = zip(FEATURES, model.coefficients.toArray().tolist())
    return sum((col(name) * weight for name, weight in weights), lit(model.intercept))


def customer_lapse_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each customer's out-of-fold 300-day churn probability and save evaluation metrics."""
    predictions = predict_churn(read_table(spark, data_dir, "order_history"))
    metrics = evaluate_churn_predictions(predictions)
    save_report(
        spark, folder or new_scratch_folder(spark, "lapse-model"), asdict(metrics)
    )
    log.info("lapse model on held-out customers: %s", metrics)
    return predictions
