"""An interpretable quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees are trained on text statistics, and the path to each node becomes a rule such as
``top_word_share <= 0.2 AND symbol_share <= 0.1``. Lasso logistic regression selects a small subset of the rules,
which is compiled into a single column expression, so inference needs neither a broadcast nor a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import sqrt
from operator import and_
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenura.llm.runtime import prepare_workers, release_memory
from tenura.llm.text_statistics import STATISTICS, statistics_column
from tenura.llm.training import (
    sample_labelled_texts,
    fit_lasso_logistic,
    prior_log_odds,
    sigmoid,
)

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000
TREES = 90
MAX_DEPTH = 3

_LEARNING_RATE = 0.3
_MIN_NODE_ROWS = 3


class Condition(NamedTuple):
    """A threshold test on one feature, identified by its index in ``STATISTICS``."""

    statistic: int
    above: bool
    cut: float

    def holds(self, features: np.ndarray | Sequence[Column]) -> np.ndarray | Column:
        """Evaluate the condition on an array with one row per feature, or on a sequence of feature columns."""
        return (
            features[self.statistic] > self.cut
            if self.above
            else features[self.statistic] <= self.cut
        )

    def __str__(self) -> str:
        return (
            f"{STATISTICS[self.statistic]} {'>' if self.above else '<='} {self.cut:.4g}"
        )


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of good quality are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        penalty: float = 0.5,
        seed: int = 0,
    ) -> Self:
        """Fit on an array with one row per feature. ``penalty`` is the L1 strength against total log loss, in nats."""
        if len(set(labels.tolist())) < 2:
            return cls(prior_log_odds(labels), {})
        # Deduplicate rules that match the same examples, keeping the shortest.
        candidates = sorted(
            _generate_boosted_rules(features, labels, np.random.default_rng(seed)),
            key=len,
            reverse=True,
        )
        rules = list(
            {
                np.packbits(_matches_rule(rule, features)).tobytes(): rule
                for rule in candidates
            }.values()
        )
        rule_matrix = np.empty((len(rules), len(labels)), np.float32)
        for row, rule in zip(rule_matrix, rules):
            row[:] = _matches_rule(rule, features)
        intercept, weights = fit_lasso_logistic(
            rule_matrix, labels, penalty / len(labels)
        )
        return cls(
            intercept,
            {rule: weight for rule, weight in zip(rules, weights.tolist()) if weight},
        )

    def compile(self, features: Column) -> Column:
        """Build a column expression for the probability of good quality from a struct of text statistics."""
        columns = [features[name] for name in STATISTICS]
        terms = [
            F.when(_matches_rule(rule, columns), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add a ``score`` from 0 to 1 for each ``text``, and ``predicted``, which is 1 when ``score >= threshold``.

        Existing columns with those names are replaced; all others are preserved. The score depends only on the row's
        full text, so identical texts score the same. Null text is treated as empty. Empty input returns no rows.
        """
        prepare_workers(documents.sparkSession)
        scored_df = documents.withColumn("score", statistics_column()).withColumn(
            "score", self.compile(F.col("score"))
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def describe(self) -> list[tuple[str, float]]:
        """Return (rule text, weight) pairs, sorted by descending absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        return [(" AND ".join(map(str, rule)), weight) for rule, weight in ranked]


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> RuleEnsemble:
    """Fit rules on up to ``max_training_rows`` labelled documents, collecting their text statistics to the driver.

    Null labels are ignored and texts are deduplicated. Unless both classes are present, the model predicts the
    smoothed proportion of label 1, which is 0.5 when there are no labels.
    """
    prepare_workers(documents.sparkSession)
    sample_df = sample_labelled_texts(documents, labels, label, max_training_rows)
    table = (
        sample_df.select("label", statistics_column().alias("of_text"))
        .select("label", "of_text.*")
        .toArrow()
    )
    examples = np.array([column.to_numpy() for column in table.columns], np.float64)
    examples = examples[:, np.lexsort(examples)]
    model = RuleEnsemble.fit(np.ascontiguousarray(examples[1:]), examples[0])
    release_memory()
    return model


def _matches_rule(
    rule: Rule, features: np.ndarray | Sequence[Column]
) -> np.ndarray | Column:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced tree to keep the expression shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _generate_boosted_rules(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[Rule]:
    """Fit gradient-boosted trees and yield the path to each node as a candidate rule.

    Each tree uses a third of the features and a sample of the rows, drawn in proportion to their absolute residuals.
    """
    margins = np.full(len(labels), prior_log_odds(labels))
    for tree_idx in range(TREES):
        probs = sigmoid(margins)
        residuals = labels - probs
        importance = np.abs(residuals) + 1e-9
        sample_probs = np.minimum(
            1, importance / importance.sum() * (200 + 12 * sqrt(len(labels)))
        )
        row_idx = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        feature_subset = rng.choice(
            len(features), max(1, len(features) // 3), replace=False
        )
        nodes = _grow_tree(
            features[:, row_idx],
            residuals[row_idx],
            1 / sample_probs[row_idx],
            feature_subset,
            1 + tree_idx % MAX_DEPTH,
            (),
        )
        for rule, is_leaf in nodes:
            yield rule
            if is_leaf:
                mask = _matches_rule(rule, features)
                margins[mask] += (
                    _LEARNING_RATE
                    * residuals[mask].sum()
                    / ((probs * (1 - probs))[mask].sum() + 1)
                )


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    weights: np.ndarray,
    feature_subset: np.ndarray,
    depth: int,
    path: Rule,
) -> Iterator[tuple[Rule, bool]]:
    """Grow the subtree at ``path``, yielding ``(rule, is_leaf)`` for each node with a non-empty path."""
    splits = [
        (*_find_best_split(features[i], residuals, weights), int(i))
        for i in feature_subset
        if depth
    ]
    gain, threshold, feature_idx = max(splits, default=(0.0, 0.0, 0))
    if path:
        yield path, not gain
    if gain:
        for condition in (
            Condition(feature_idx, False, threshold),
            Condition(feature_idx, True, threshold),
        ):
            mask = condition.holds(features)
            rule = (
                *(ancestor for ancestor in path if ancestor[:2] != condition[:2]),
                condition,
            )
            yield from _grow_tree(
                features[:, mask],
                residuals[mask],
                weights[mask],
                feature_subset,
                depth - 1,
                rule,
            )


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return the best split's reduction in weighted squared error and its threshold, midway between adjacent values."""
    if len(values) < 2 * _MIN_NODE_ROWS:
        return 0.0, 0.0
    order = np.argsort(values, kind="stable")
    values = values[order]
    left_weights = np.cumsum(weights[order])[:-1]
    left_sums = np.cumsum(
        (weights * (residuals - np.average(residuals, weights=weights)))[order]
    )[:-1]
    gains = np.where(
        values[1:] > values[:-1],
        left_sums**2 * (1 / left_weights + 1 / (weights.sum() - left_weights)),
        0,
    )
    best_idx = (
        _MIN_NODE_ROWS
        - 1
        + gains[_MIN_NODE_ROWS - 1 : len(values) - _MIN_NODE_ROWS].argmax()
    )
    return round(float(gains[best_idx]), 9), float(
        values[best_idx : best_idx + 2].mean()
    )
