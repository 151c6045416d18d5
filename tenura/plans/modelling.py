"""Jobs for propensity scoring, forecasting, effect estimation and segmentation.

Each prediction job writes its predictions to a table named after the job. Evaluation metrics for the months after
the cutoff go to ``<name>_quality``, along with the method used, which depends on the available history.
"""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenura.models import (
    churn_factors,
    cohort_quality,
    forecasts,
    projection,
    propensity,
)
from tenura.models import segments as clustering
from tenura.models.evaluation import amount_quality, probability_quality
from tenura.plans.building import (
    stg_acq_orders,
    stg_activity,
    stg_customers,
    get_or_build_monthly_table,
)
from tenura.plans.defaults import AS_OF, HALF_YEAR_AGO, QUARTER_AGO, YEAR_AGO
from tenura.plans.registry import job
from tenura.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@job
def churn_prediction(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cutoff: date = QUARTER_AGO,
) -> DataFrame:
    """Predict the probability that customers active in the cutoff month have an inactive month in the next three."""
    predictions = _score(spark, source, propensity.CHURN, cutoff).selectExpr(
        "customer_id", "score AS churn_probability", "outcome = 1 AS churned", "method"
    )
    evaluate = partial(
        probability_quality, probability="churn_probability", happened="churned"
    )
    return _publish_predictions(
        Warehouse(spark, target), "churn_prediction", predictions, evaluate, cutoff
    )


@job
def winback_prediction(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cutoff: date = QUARTER_AGO,
) -> DataFrame:
    """Predict the probability that customers who lapsed by the cutoff month reactivate within three months."""
    predictions = _score(spark, source, propensity.WINBACK, cutoff).selectExpr(
        "customer_id",
        "score AS return_probability",
        "outcome = 1 AS returned",
        "method",
    )
    evaluate = partial(
        probability_quality, probability="return_probability", happened="returned"
    )
    return _publish_predictions(
        Warehouse(spark, target), "winback_prediction", predictions, evaluate, cutoff
    )


@job
def lifetime_days_prediction(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cutoff: date = YEAR_AGO,
) -> DataFrame:
    """Predict each customer's subscribed days in the year after the cutoff, as an input to lifetime value."""
    predictions = _score(spark, source, propensity.SUBSCRIBED_SHARE, cutoff).selectExpr(
        "customer_id",
        "score * horizon_days AS predicted_days",
        "bigint(days_ahead) AS actual_days",
        "method",
    )
    evaluate = partial(amount_quality, predicted="predicted_days", actual="actual_days")
    return _publish_predictions(
        Warehouse(spark, target),
        "lifetime_days_prediction",
        predictions,
        evaluate,
        cutoff,
    )


@job
def cohort_curve_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cutoff: date = YEAR_AGO,
    horizon: int = 12,
    cohorts: int = 6,
) -> DataFrame:
    """Forecast the unobserved months of the most recent cohorts' retention curves from older cohorts."""
    curves = forecasts.cohort_curve_forecast(
        stg_activity(spark, source), cutoff, horizon, cohorts
    )
    evaluate = partial(
        amount_quality,
        predicted="predicted_pct",
        actual="actual_pct",
        weight="cohort_size",
    )
    return _publish_predictions(
        Warehouse(spark, target), "cohort_curve_forecast", curves, evaluate, cutoff
    )


@job
def active_customers_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cutoff: date = HALF_YEAR_AGO,
    horizon: int = 6,
) -> DataFrame:
    """Forecast each country's monthly active customers for the months after the cutoff."""
    activity = stg_activity(spark, source)
    customers = stg_customers(spark, source)
    counts = forecasts.active_customers_forecast(activity, customers, cutoff, horizon)
    evaluate = partial(
        amount_quality, predicted="predicted_customers", actual="actual_customers"
    )
    return _publish_predictions(
        Warehouse(spark, target), "active_customers_forecast", counts, evaluate, cutoff
    )


@job
def active_base_projection(
    spark: SparkSession, source: str, *, as_of: date = AS_OF, horizon: int = 36
) -> DataFrame:
    """Project monthly customer counts per lifecycle state, assuming last year's transition and acquisition rates."""
    return projection.active_base_projection(
        stg_activity(spark, source), as_of, horizon
    )


@job
def cohort_quality_index(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rank monthly cohorts by quality, controlling for the effect of tenure."""
    return cohort_quality.cohort_quality_index(
        get_or_build_monthly_table(spark, source, target)
    )


@job
def churn_drivers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    penalty: float = 0.0005,
) -> DataFrame:
    """Estimate how each country, acquisition category and month of tenure changes the odds of churn."""
    return churn_factors.churn_odds(
        get_or_build_monthly_table(spark, source, target), penalty
    )


@job
def customer_segments(
    spark: SparkSession, source: str, *, as_of: date = AS_OF, segments: int = 5
) -> DataFrame:
    """Cluster customers into behavioural segments by recency, loyalty and reactivation frequency."""
    return clustering.segment_customers(stg_activity(spark, source), as_of, segments)


def _score(
    spark: SparkSession, source: str, prediction_target: propensity.Target, cutoff: date
) -> DataFrame:
    tables = (
        stg_activity(spark, source),
        stg_customers(spark, source),
        stg_acq_orders(spark, source),
    )
    return propensity.score_customers(*tables, prediction_target, cutoff)


def _publish_predictions(
    warehouse: Warehouse,
    table: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    cutoff: date,
) -> DataFrame:
    with warehouse.together():
        stored_df = warehouse.replace(
            table, predictions.withColumnRenamed("method", "_method"), as_of=cutoff
        )
        method = (
            warehouse.read(table, bookkeeping=True)
            .limit(1)
            .selectExpr("max(_method)")
            .first()[0]
        )
        metrics_df = evaluate(stored_df).withColumn(
            "method", F.lit(method).cast("string")
        )
        metrics_df = warehouse.replace(f"{table}_quality", metrics_df, as_of=cutoff)
    log.info(
        "%s by %s on the months after %s: %s",
        table,
        method,
        cutoff,
        dict(metrics_df.drop("method").collect()),
    )
    return stored_df
