"""Estimate the effects of country, acquisition category and tenure on monthly churn odds, controlling for each other.

Country and category are free text, so their cardinality grows with the data. However, at most 1 / ``COMMON_SHARE``
levels per factor can reach that share of the examples. These common levels are fitted with joint Newton steps, using
a Hessian of bounded size. For rare levels the penalty dominates the off-diagonal terms, so their weights are updated
independently in Spark and never collected to the driver.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenura.operators.monthly import IS_AT_RISK
from tenura.sources.schemas import CATEGORY, COUNTRY
from tenura.sources.scratch import materialize

FACTORS = ("country", "category", "tenure")
COMMON_SHARE = 0.001
MAX_STEPS = 200
TOLERANCE = 1e-7

# Reserved indices in the common weight vector: the intercept, and a zero placeholder for rare and null levels.
_INTERCEPT, _NONE = 0, 1


def churn_odds(
    monthly: DataFrame, penalty: float = 0.0005, max_tenure: int = 12
) -> DataFrame:
    """Return an odds ratio for each factor level, from a ridge logistic regression on at-risk months.

    A month is at risk if the customer was active in the previous month. The loss is the mean log loss plus
    ``penalty`` times the squared weights. Identical examples are aggregated into one weighted row, so the monthly
    table is scanned once and each iteration processes only the observed combinations. The result is empty unless
    both outcome classes are present.
    """
    cells = materialize(
        monthly.where(IS_AT_RISK)
        .groupBy(
            F.col(COUNTRY).alias("country"),
            F.col(CATEGORY).alias("category"),
            F.expr(
                f"string(least(months_since_acquisition, {max_tenure:d})) AS tenure"
            ),
        )
        .agg(F.count("*").alias("examples"), F.count_if("is_churn").alias("churns"))
    )
    example_count, churn_count = cells.selectExpr(
        "sum(examples)", "sum(churns)"
    ).first()
    if churn_count and churn_count < example_count:
        fitted = _fit_factor_weights(cells, penalty, example_count, churn_count)
    else:
        fitted = cells.limit(0).withColumns(
            {f"{factor}_weight": F.lit(0.0) for factor in FACTORS}
        )
    stack_args = ", ".join(
        f"'{factor}', {factor}, {factor}_weight" for factor in FACTORS
    )
    return (
        fitted.selectExpr(
            f"stack({len(FACTORS)}, {stack_args}) AS (factor, level, weight)",
            "examples",
            "churns",
        )
        .where("level IS NOT NULL")
        .groupBy("factor", "level")
        .agg(
            *map(
                F.expr,
                (
                    "sum(examples) AS examples",
                    "sum(churns) AS churns",
                    "exp(max(weight)) AS odds_ratio",
                ),
            )
        )
    )


def _fit_factor_weights(
    cells: DataFrame, penalty: float, example_count: int, churn_count: int
) -> DataFrame:
    """Fit the regression and return the cells with a ``<factor>_weight`` column for each factor."""
    cells, weight_count = _with_weight_indices(cells, example_count)
    ridge, common_weights = 2 * penalty * example_count, np.zeros(weight_count)
    common_weights[_INTERCEPT] = np.log(churn_count / (example_count - churn_count))
    for _ in range(MAX_STEPS):
        step = _joint_newton_step(
            _with_derivatives(cells, common_weights), common_weights, ridge
        )
        common_weights -= step / max(1, np.abs(step).max())
        cells = materialize(
            _update_rare_weights(_with_derivatives(cells, common_weights), ridge)
        )
        if (
            max(np.abs(step).max(), cells.selectExpr("max(moved)").first()[0])
            < TOLERANCE
        ):
            weights = {
                f"{factor}_weight": _factor_weight(factor, common_weights)
                for factor in FACTORS
            }
            return cells.withColumns(weights)
    raise RuntimeError(
        f"the churn regression has not converged after {MAX_STEPS} steps; raise the penalty"
    )


def _with_weight_indices(cells: DataFrame, example_count: int) -> tuple[DataFrame, int]:
    """Assign each common level an index in the weight vector, and initialize the weight columns for rare levels."""
    weight_count = _NONE + 1
    for factor in FACTORS:
        totals = (
            cells.dropna(subset=[factor])
            .groupBy(F.md5(factor))
            .agg(F.sum("examples").alias("examples"))
        )
        digests = sorted(
            row[0]
            for row in totals.where(
                F.col("examples") >= COMMON_SHARE * example_count
            ).collect()
        )
        indices = F.map_from_arrays(
            F.lit(digests).cast("array<string>"),
            F.lit(np.arange(len(digests)) + weight_count),
        )
        weight_index = F.coalesce(
            F.try_element_at(indices, F.md5(factor)), F.lit(_NONE)
        ).cast("int")
        cells = cells.withColumns(
            {f"{factor}_slot": weight_index, f"{factor}_weight": F.lit(0.0)}
        )
        weight_count += len(digests)
    return cells, weight_count


def _factor_weight(factor: str, common_weights: np.ndarray) -> Column:
    return F.get(F.lit(common_weights), f"{factor}_slot") + F.col(f"{factor}_weight")


def _with_derivatives(cells: DataFrame, common_weights: np.ndarray) -> DataFrame:
    """Add ``slope`` and ``curvature``: the first and second derivatives of the loss with respect to the log odds."""
    terms = (_factor_weight(factor, common_weights) for factor in FACTORS)
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(common_weights[_INTERCEPT]))))
    derivatives = {
        "slope": F.expr("examples * chance - churns"),
        "curvature": F.expr("examples * chance * (1 - chance)"),
    }
    return cells.withColumn("chance", probability).withColumns(derivatives)


def _joint_newton_step(
    cells: DataFrame, common_weights: np.ndarray, ridge: float
) -> np.ndarray:
    pairs = list(
        combinations_with_replacement(
            [str(_INTERCEPT), *(f"{factor}_slot" for factor in FACTORS)], 2
        )
    )
    stack_expr = (
        f"stack({len(pairs)}, {', '.join(map(', '.join, pairs))}) AS (one, other)"
    )
    entries = cells.selectExpr(stack_expr, "slope", "curvature").where(
        f"{_NONE} NOT IN (one, other)"
    )
    totals = entries.groupBy("one", "other").sum("slope", "curvature").toArrow()
    i, j, slopes, curvatures = (column.to_numpy() for column in totals.columns)
    penalties = np.where(np.arange(len(common_weights)) == _INTERCEPT, 0, ridge)
    hessian = np.zeros((len(common_weights), len(common_weights)))
    hessian[i, j] = hessian[j, i] = curvatures
    hessian[np.diag_indices(len(common_weights))] += penalties
    return np.linalg.solve(
        hessian,
        np.bincount(i, slopes * (i == j), len(common_weights))
        + penalties * common_weights,
    )


def _update_rare_weights(cells: DataFrame, ridge: float) -> DataFrame:
    """Apply a Newton step to each rare level's weight. Other cells each get their own window to avoid skew."""
    cells = cells.withColumn("moved", F.lit(0.0))
    for factor in FACTORS:
        is_rare = F.expr(f"{factor}_slot = {_NONE} AND {factor} IS NOT NULL")
        weight = F.col(f"{factor}_weight")
        level_window = Window.partitionBy(
            factor, F.when(~is_rare, F.xxhash64(*FACTORS))
        )
        step = (F.sum("slope").over(level_window) + ridge * weight) / (
            F.sum("curvature").over(level_window) + ridge
        )
        cells = cells.withColumn("step", F.when(is_rare, step).otherwise(0.0))
        max_abs_step = F.expr("greatest(moved, abs(step))")
        cells = cells.withColumns(
            {f"{factor}_weight": weight - F.col("step"), "moved": max_abs_step}
        )
    return cells
