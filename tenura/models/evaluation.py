"""Model evaluation metrics. Each function returns one row per ``measure``, with its ``value``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.ordering import OrderedGroups


def probability_quality(
    scored: DataFrame, probability: str, happened: str
) -> DataFrame:
    """Compute ROC AUC, the Brier score, the mean predicted probability and the observed positive rate."""
    totals_by_score = scored.groupBy(F.col(probability).alias("score")).agg(
        F.expr(f"double(count_if({happened})) AS positives"),
        F.expr(f"double(count_if(NOT {happened})) AS negatives"),
        F.expr(f"sum({probability}) AS expected"),
        F.expr(f"sum(pow({probability} - int({happened}), 2)) AS squared_error"),
    )
    return _compute_metrics(
        OrderedGroups.of(totals_by_score, [], ["score"])
        .with_sum_before("outranked", "negatives")
        .rows,
        rows="sum(positives + negatives)",
        roc_auc="try_divide(sum(positives * (outranked + negatives / 2)), sum(positives) * sum(negatives))",
        brier_score="sum(squared_error) / sum(positives + negatives)",
        mean_probability="sum(expected) / sum(positives + negatives)",
        observed_share="sum(positives) / sum(positives + negatives)",
    )


def amount_quality(
    scored: DataFrame, predicted: str, actual: str, weight: str = "1"
) -> DataFrame:
    """Compute the weighted mean absolute error, and errors normalized by the actual values' total and variance."""
    return _compute_metrics(
        scored.selectExpr(
            f"{predicted} - {actual} AS error",
            f"{actual} AS actual",
            f"{weight} AS weight",
        ),
        rows="count(*)",
        mean_absolute_error="try_divide(sum(abs(error) * weight), sum(weight))",
        relative_absolute_error="try_divide(sum(abs(error) * weight), sum(actual * weight))",
        relative_bias="try_divide(sum(error * weight), sum(actual * weight))",
        unexplained_variance="try_divide(avg(error * error), var_pop(actual))",
    )


def _compute_metrics(df: DataFrame, **metric_exprs: str) -> DataFrame:
    metrics = df.agg(
        *(F.expr(f"double({expr})").alias(name) for name, expr in metric_exprs.items())
    )
    return metrics.unpivot([], list(metric_exprs), "measure", "value")
