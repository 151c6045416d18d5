"""Shared training utilities: fold assignment, labelled text sampling, count pruning and logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenura.functions.rows import broadcast_if_small
from tenura.sources.scratch import materialize

_NEW_COLUMNS_PER_STEP = 12
_SWEEPS_PER_STEP = 50


def assign_fold(key_col: str, num_folds: int) -> Column:
    """Assign folds by the CRC-32 of the key string modulo ``num_folds``, so other tools can reproduce the split."""
    return F.crc32(F.col(key_col).cast("string")) % num_folds


def sample_labelled_texts(
    documents_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled documents by id hash and return their distinct ``text, label`` pairs.

    Labels other than 0 and 1, and ids with conflicting labels, are dropped. Documents are deduplicated by id.
    """
    valid_labels_df = labels_df.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).where("label IN (0, 1)")
    consistent_labels_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where("label IN (0, 1)")
    )
    matched_df = materialize(
        consistent_labels_df.join(documents_df.select("doc_id").distinct(), "doc_id")
    )
    # Downsample first to keep the sort small regardless of the number of labels.
    downsampled_df = matched_df.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(matched_df.count() + 1)) < 2 * max_rows + 100
    )
    sampled_labels_df = materialize(
        downsampled_df.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    )
    texts_df = documents_df.selectExpr("doc_id", "coalesce(string(text), '') AS text")
    grouped_sample = texts_df.join(
        broadcast_if_small(sampled_labels_df, max_rows), "doc_id"
    ).groupBy("doc_id", "label")
    return (
        grouped_sample.agg(F.max("text").alias("text"))
        .selectExpr("text", "int(label) AS label")
        .distinct()
    )


def most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Keep rows above the lowest ``count`` threshold that leaves at most ``limit`` rows, without a global sort.

    Only distinct counts are collected to the driver, and there are fewer than ``sqrt(2 * sum(count))`` of them.
    """
    cumulative_rows = 0
    for count, num_rows in sorted(
        counts_df.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        cumulative_rows += num_rows
        if cumulative_rows > limit:
            return counts_df.where(F.col("count") > count)
    return counts_df


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of the positive class with add-one smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_lasso_logistic(
    columns: np.ndarray, targets: np.ndarray, penalty: float, tolerance: float = 1e-7
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize the mean log loss plus ``penalty`` times the weights' L1 norm.

    ``columns`` has one row per feature. Each proximal Newton step updates an active set: the features with nonzero
    weights and a few with the largest KKT violations. Fitting stops when the objective improves by at most
    ``tolerance``.
    """
    intercept = prior_log_odds(targets)
    weights = np.zeros(len(columns))
    logits = np.full(len(targets), intercept)
    improvement = np.inf

    def objective(trial_logits: np.ndarray, coefs: np.ndarray) -> float:
        return (
            np.mean(np.logaddexp(0, trial_logits) - targets * trial_logits)
            + penalty * np.abs(coefs[1:]).sum()
        )

    while improvement > tolerance:
        probabilities = sigmoid(logits)
        residuals = (probabilities - targets) / len(targets)
        violations = np.where(
            weights == 0, np.abs(columns @ residuals.astype(columns.dtype)) - penalty, 0
        )
        candidates = np.argsort(-violations, kind="stable")[:_NEW_COLUMNS_PER_STEP]
        active_set = np.union1d(
            np.flatnonzero(weights), candidates[violations[candidates] > 0]
        )
        design = np.vstack([np.ones(len(targets)), columns[active_set]])
        hessian = (
            (design * np.maximum(probabilities * (1 - probabilities), 1e-9))
            @ design.T
            / len(targets)
        )
        coefs = np.append(intercept, weights[active_set])
        step = _solve_quadratic(design @ residuals, hessian, coefs, penalty) - coefs
        prev_loss = objective(coefs @ design, coefs)
        while (
            improvement := prev_loss - objective((coefs + step) @ design, coefs + step)
        ) < 0:
            step /= 2
        intercept, weights[active_set], logits = (
            coefs[0] + step[0],
            (coefs + step)[1:],
            (coefs + step) @ design,
        )
    return float(intercept), weights


def _solve_quadratic(
    gradient: np.ndarray, hessian: np.ndarray, initial_coefs: np.ndarray, penalty: float
) -> np.ndarray:
    """Run coordinate descent on the quadratic approximation of the loss. The intercept (index 0) is not penalized."""
    coefs = initial_coefs.copy()
    for _ in range(_SWEEPS_PER_STEP):
        for i, row in enumerate(hessian):
            unpenalized = coefs[i] - gradient[i] / row[i]
            threshold = penalty / row[i] if i else 0.0
            new_coef = max(unpenalized - threshold, 0.0) + min(
                unpenalized + threshold, 0.0
            )
            if new_coef != coefs[i]:
                gradient = gradient + (new_coef - coefs[i]) * row
                coefs[i] = new_coef
    return coefs
