"""Toxicity classification using the likelihood ratio of toxic and non-toxic Kneser-Ney language models.

One pair of models is byte-level, so it needs no vocabulary, works in any language and generalizes to unseen
inflections. A second, word-level pair catches insults spelled similarly to harmless words. Each pair's log-likelihood
ratio is normalized by text length, and logistic regression maps these two evidence values to a probability. The
regression is fitted on out-of-fold scores.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.rows import sum_columns
from tenura.llm.kneser_ney import BYTES, WORDS, Alphabet, ClassModels
from tenura.llm.runtime import prepare_workers, broadcast_model
from tenura.llm.shingles import shingle_sets
from tenura.llm.texts import iter_chunks, apply_text_udf
from tenura.llm.training import (
    sample_labelled_texts,
    fit_lasso_logistic,
    most_frequent,
    prior_log_odds,
    sigmoid,
)
from tenura.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 50_000
# Per-alphabet smoothing term added to the text length, so one unusual word cannot dominate a very short text's score.
PRIOR_LENGTHS = {BYTES: 200, WORDS: 35}

_FOLDS = 3
_COUNT_COLUMNS = [f"count_{fold}_{label}" for fold in range(_FOLDS) for label in (0, 1)]


class Calibration(NamedTuple):
    """Maps the model pairs' evidence to a probability. Values far beyond ``scales`` are compressed logarithmically."""

    intercept: float
    weights: np.ndarray
    scales: np.ndarray

    @classmethod
    def fit(cls, evidence: np.ndarray, labels: np.ndarray) -> Self:
        """Fit Platt scaling on one row of evidence per model pair, dropping pairs that get a negative weight."""
        num_positive = labels.sum()
        weights = np.zeros(len(evidence))
        if not 0 < num_positive < len(labels):
            return cls(prior_log_odds(labels), weights, np.ones((len(evidence), 1)))
        scales = 4 * evidence[:, labels == 0].std(
            axis=1, keepdims=True
        ) + 0.1 * evidence.std(axis=1, keepdims=True)
        features = np.arcsinh(evidence / (scales + 1e-6))
        targets = np.where(
            labels,
            (num_positive + 1) / (num_positive + 2),
            1 / (len(labels) - num_positive + 2),
        )
        while True:
            intercept, weights = fit_lasso_logistic(
                features, targets, penalty=0.01 / len(labels)
            )
            if weights.min() >= 0:
                return cls(intercept, weights, scales + 1e-6)
            features[weights.argmin()] = 0

    def chances(self, evidence: np.ndarray) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            self.intercept
            + (self.weights[:, None] * np.arcsinh(evidence / self.scales)).sum(axis=0)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated toxicity classifier with one pair of language models per alphabet."""

    pairs: Sequence[ClassModels]
    calibration: Calibration

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1 and a ``predicted`` label, which is 1 when ``score >= threshold``.

        Existing columns with those names are replaced; all others are kept. Each score depends only on the row's full
        ``text``, so identical texts score the same. Null or empty text contributes no evidence. An empty input returns
        no rows.
        """
        model_bc = broadcast_model(documents.sparkSession, self)

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                model_bc.value.calibration.chances(
                    _compute_evidence(model_bc.value.pairs, texts)
                )
            )

        scored_df = documents.withColumn(
            "score", apply_text_udf(predict_proba, "double")
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_ngrams: int | None = None,
) -> ToxicityModel:
    """Train a toxicity model on at most ``max_training_rows`` labelled documents, counting n-grams in Spark.

    Null labels are ignored. Texts are deduplicated per label by minimum shingle hash, so a heavily duplicated toxic
    document does not bias the model against its harmless words. Unless both classes are present, the model predicts
    the smoothed positive rate, which is 0.5 if there are no labels.

    By default the models include every training n-gram and are broadcast at about 20 bytes per n-gram. Set
    ``max_ngrams`` to shrink them by pruning the rarest n-grams, which are then also excluded from backoff estimates.
    """
    prepare_workers(documents.sparkSession)
    with scratch_scope():
        sample_df = sample_labelled_texts(documents, labels, label, max_training_rows)
        sample_df = sample_df.withColumn(
            "family", apply_text_udf(_min_shingle_hashes, "long")
        ).groupBy("family", "label")
        sample_df = materialize(
            sample_df.agg(F.max("text").alias("text")).withColumn(
                "fold", F.col("family") % _FOLDS
            )
        )
        ngram_counts = {
            alphabet: _count_ngrams(sample_df, alphabet, max_ngrams)
            for alphabet in PRIOR_LENGTHS
        }

        def fit_on_folds(fold_mask: np.ndarray) -> list[ClassModels]:
            return [
                ClassModels.fit(alphabet, ngrams, fold_mask @ counts)
                for alphabet, (ngrams, counts) in ngram_counts.items()
            ]

        out_of_fold_scores = (
            _score_examples(
                sample_df.where(f"fold = {fold}"),
                fit_on_folds(np.arange(_FOLDS) != fold),
            )
            for fold in range(_FOLDS)
        )
        examples = np.hstack(list(out_of_fold_scores))
        examples = examples[:, np.lexsort(examples)]
        return ToxicityModel(
            fit_on_folds(np.ones(_FOLDS, bool)),
            Calibration.fit(examples[1:], examples[0]),
        )


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    return pa.array(
        (int(shingles[:1].sum()) >> 1 for shingles in shingle_sets(texts)), pa.int64()
    )


def _compute_evidence(
    model_pairs: Sequence[ClassModels], texts: pa.Array
) -> np.ndarray:
    evidence = np.empty((len(model_pairs), len(texts)))
    for row, models in zip(evidence, model_pairs):
        log_ratios, lengths = models.log_ratios(texts)
        row[:] = log_ratios / (lengths + PRIOR_LENGTHS[models.alphabet])
    return evidence


def _count_ngrams(
    sample_df: DataFrame, alphabet: Alphabet, max_ngrams: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's sorted n-grams and their counts by fold and label."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            ngrams, offsets = alphabet.ngrams(chunk["text"])
            bins, distinct_ngrams = pd.factorize(ngrams, size_hint=1 << 16)
            column_indices = 2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy()
            bins += np.repeat(column_indices * len(distinct_ngrams), np.diff(offsets))
            counts = np.bincount(
                bins, minlength=len(_COUNT_COLUMNS) * len(distinct_ngrams)
            ).reshape(len(_COUNT_COLUMNS), len(distinct_ngrams))
            yield pa.record_batch([distinct_ngrams, *counts], ["gram", *_COUNT_COLUMNS])

    partial_counts_df = sample_df.mapInArrow(
        count_partition, ", ".join(f"{name} long" for name in ("gram", *_COUNT_COLUMNS))
    )
    counts_df = materialize(
        partial_counts_df.groupBy("gram")
        .agg(*sum_columns(_COUNT_COLUMNS))
        .withColumn("count", F.expr(" + ".join(_COUNT_COLUMNS)))
    )
    pruned_df = (
        counts_df if max_ngrams is None else most_frequent(counts_df, max_ngrams)
    ).orderBy("gram")
    table = pruned_df.select(
        "gram", F.array(*_COUNT_COLUMNS).cast("array<float>").alias("counts")
    ).toArrow()
    return table["gram"].to_numpy(), pc.list_flatten(
        table["counts"]
    ).to_numpy().reshape(-1, _FOLDS, 2)


def _score_examples(
    examples_df: DataFrame, model_pairs: Sequence[ClassModels]
) -> np.ndarray:
    """Return a matrix with the labels in the first row, followed by one row of evidence per model pair."""
    pairs_bc = broadcast_model(examples_df.sparkSession, model_pairs)
    evidence_col = apply_text_udf(
        lambda texts: pa.array(_compute_evidence(pairs_bc.value, texts).T.tolist()),
        "array<double>",
    )
    rows = [
        (label, *evidence)
        for label, evidence in examples_df.select("label", evidence_col).collect()
    ]
    pairs_bc.destroy()
    return np.reshape(rows, (-1, 1 + len(model_pairs))).T
