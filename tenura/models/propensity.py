"""Compute customer propensity scores as of a cutoff date.

Churn, win-back and the share of days subscribed all lie between 0 and 1, so they use the same model: a binomial
regression with a small ridge penalty. It is trained on earlier cutoffs whose outcomes were fully observed by the
scoring cutoff. Fitting takes about ten passes over the examples and is deterministic, so scores are reproducible.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenura.functions.dates import cutoff_month
from tenura.models.features import FEATURES, build_examples
from tenura.sources.schemas import CATEGORY, COUNTRY
from tenura.sources.scratch import prepare_lookup_table, materialize

# Pseudo-count that shrinks the mean outcome of each country and category toward the global mean.
CATEGORICAL_SMOOTHING = 100
# Ridge penalty strength as an equivalent number of examples. The minimum penalty keeps the fit well posed.
PRIOR_EXAMPLES = 20
MIN_PENALTY = 1e-6

_CATEGORICAL_COLUMNS = (COUNTRY, CATEGORY)
_INPUT_COLUMNS = tuple(f"input_{index}" for index in range(len(FEATURES)))
_EFFECT_COLUMNS = tuple(f"{column}_effect" for column in _CATEGORICAL_COLUMNS)
_PASSTHROUGH_COLUMNS = ("customer_id", "days_ahead", "horizon_days")


@dataclass(frozen=True)
class Target:
    """A prediction target. ``outcome`` and ``population`` are SQL expressions over ``features.build_examples``.

    ``training_lags`` are the months from each training cutoff to the scoring cutoff. Each must be at least
    ``horizon`` months to prevent label leakage.
    """

    outcome: str
    population: str
    horizon: int
    training_lags: tuple[int, ...]

    def __post_init__(self) -> None:
        if min(self.training_lags) < self.horizon:
            raise ValueError("a training outcome would reach past the cutoff")


CHURN = Target(
    "months_ahead < 3", "idle_months = 0", horizon=3, training_lags=(3, 6, 12)
)
WINBACK = Target(
    "months_ahead > 0", "idle_months > 0", horizon=3, training_lags=(3, 6, 12)
)
SUBSCRIBED_SHARE = Target(
    "days_ahead / horizon_days", "true", horizon=12, training_lags=(12, 18)
)


def score_customers(
    activity: DataFrame,
    customers: DataFrame,
    acq_orders: DataFrame,
    target: Target,
    cutoff: date,
) -> DataFrame:
    """Return the target population at a month end, with each customer's ``score`` and ``outcome`` observed so far.

    ``method`` is 'regression', or 'base_rate' when there is insufficient training data to fit a model.
    """
    scoring_month = cutoff_month(cutoff)
    cutoffs = [scoring_month, *(scoring_month - lag for lag in target.training_lags)]
    examples = materialize(
        build_examples(activity, customers, acq_orders, cutoffs, target.horizon)
        .where(target.population)
        .selectExpr(
            *_PASSTHROUGH_COLUMNS,
            "cutoff",
            f"double({target.outcome}) AS outcome",
            *(
                f"coalesce(unhex(sha2({column}, 256)), X'') AS {column}"
                for column in _CATEGORICAL_COLUMNS
            ),
            *(
                f"coalesce(double({feature}), 0) AS {name}"
                for feature, name in zip(FEATURES, _INPUT_COLUMNS)
            ),
        )
    )
    is_training = F.col("cutoff") < scoring_month
    examples = _with_target_encoding(examples, examples.where(is_training))
    score, method = _fit(examples.where(is_training))
    return examples.where(~is_training).select(
        *_PASSTHROUGH_COLUMNS,
        score.alias("score"),
        "outcome",
        F.lit(method).alias("method"),
    )


def _fit(training: DataFrame) -> tuple[Column, str]:
    """Fit the model and return a scoring expression over the same columns, along with the method name."""
    candidates = (*_INPUT_COLUMNS, *_EFFECT_COLUMNS)
    example_count, outcome_sum, *variance_flags = training.selectExpr(
        "count(*)",
        "coalesce(sum(outcome), 0)",
        *(f"max({name}) - min({name}) > 1e-9" for name in candidates),
    ).first()
    # Drop constant features: they make the system singular, so Spark would fall back to an approximate solver.
    features = [
        F.col(name)
        for name, has_variance in zip(candidates, variance_flags)
        if has_variance
    ]
    if outcome_sum in (0, example_count) or not features:
        # Fall back to the smoothed base rate when there are no examples, only one class or no usable features.
        return F.lit((outcome_sum + 1) / (example_count + 2)), "base_rate"
    vectors = training.select(
        array_to_vector(F.array(*features)).alias("features"), "outcome"
    ).persist()
    try:
        penalty = max(PRIOR_EXAMPLES / example_count, MIN_PENALTY)
        model = GeneralizedLinearRegression(
            family="binomial", labelCol="outcome", regParam=penalty
        ).fit(vectors)
    finally:
        vectors.unpersist()
    terms = F.zip_with(
        F.array(*features),
        F.lit(model.coefficients.toArray()),
        lambda value, weight: value * weight,
    )
    log_odds = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + F.exp(-log_odds)), "regression"


def _with_target_encoding(df: DataFrame, training: DataFrame) -> DataFrame:
    """Target-encode exact country and category values as smoothed log-odds shifts. Values unseen in training get 0."""
    base_rate = training.selectExpr(
        "(coalesce(sum(outcome), 0) + 1) / (count(*) + 2)"
    ).first()[0]
    odds_ratio = f"(sum(outcome) / {base_rate}D + {CATEGORICAL_SMOOTHING}) / (sum(1 - outcome) / {1 - base_rate}D + {CATEGORICAL_SMOOTHING})"
    for column, effect in zip(_CATEGORICAL_COLUMNS, _EFFECT_COLUMNS):
        df = df.join(
            prepare_lookup_table(
                training.groupBy(column).agg(F.expr(f"ln({odds_ratio}) AS {effect}"))
            ),
            column,
            "left",
        )
    return df.fillna(0.0, _EFFECT_COLUMNS)
