"""Sample a corpus to target token shares by iterative proportional fitting, or raking (Deming and Stephan, 1940).

Each value of each dimension, such as a source, a language or a topic, has a scaling factor, and a document's sampling
probability is the product of its values' factors. Raking scales one dimension's factors at a time until the expected
token counts meet all targets at once. It operates only on token totals per cell (combination of values), which stay
in Spark regardless of the number of sources. Only built-in Spark expressions are used.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenura.functions.rows import broadcast_if_small, join_null_safe, union_all
from tenura.sources.scratch import materialize

log = logging.getLogger(__name__)

# Phrases used to infer a document's topic, for corpora without topic labels.
TOPIC_PHRASES = {
    "legal": ("licensed under", "Licensed under", "All rights reserved"),
    "technical": ("password", "token =", "api_key"),
    "contact": ("@",),
}


@dataclass(frozen=True)
class Target:
    """The target token distribution for one dimension.

    Values in ``shares`` get those fractions. All others, including null, split the remainder in proportion to their
    token counts raised to ``exponent``: 1 preserves their proportions and 0 makes them uniform. The shares of the
    values present in the data are normalized to sum to one.
    """

    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if (
            any(share < 0 for share in self.shares.values())
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("shares can't be negative or add up to more than one")


@dataclass(frozen=True)
class Mixture:
    """Raked ``cells``: the values ``level_0``, ``level_1``, ... with their ``tokens`` and sampling ``probability``."""

    cells: DataFrame
    dimensions: Sequence[str]
    size: int

    def sample(
        self, documents: DataFrame, key: str = "doc_id", seed: int = 0
    ) -> DataFrame:
        """Sample each document with its cell's probability, which is added as ``probability``.

        The random draw is a hash of the key and the seed, so task retries select the same rows, and rows with equal
        keys, including null, share a draw. Documents with no matching cell are dropped.
        """
        levels = _level_columns(self.dimensions)
        uniform = F.shiftrightunsigned(
            F.xxhash64(F.lit(f"mixture {seed}"), key), 11
        ) / float(1 << 53)
        with_draws = documents.select(
            F.struct("*").alias("document"), uniform.alias("draw"), *levels.values()
        )
        cells = broadcast_if_small(self.cells.select(*levels, "probability"), self.size)
        sampled = join_null_safe(with_draws, cells, list(levels)).where(
            "draw < probability"
        )
        return sampled.select(
            F.col("document")
            .withField("probability", sampled["probability"])
            .alias("row")
        ).select("row.*")

    def marginals(self) -> DataFrame:
        """Return the available, target and expected token counts for each ``dimension`` and ``value``."""
        return union_all(
            self.cells.groupBy(
                F.lit(dimension).alias("dimension"),
                F.col(f"level_{dim_index}").alias("value"),
            ).agg(
                F.sum("tokens").alias("available_tokens"),
                F.max(f"target_{dim_index}").alias("target_tokens"),
                F.expr("sum(tokens * probability) AS expected_tokens"),
            )
            for dim_index, dimension in enumerate(self.dimensions)
        )


def mix_to_targets(
    documents: DataFrame,
    targets: Mapping[str, Target],
    token_count: Column,
    budget: float,
    seed: int = 0,
) -> DataFrame:
    """Sample the fraction ``budget`` of all tokens so that each dimension matches its distribution in ``targets``.

    Returns the sampled documents with all their columns and their ``probability``, which overwrites any column of
    that name. Null is a separate value in every dimension. Null or negative token counts are treated as zero, and
    such documents are sampled like the rest of their cell. Duplicate rows each count. Empty input returns no rows.
    """
    return rake(documents, targets, token_count, budget).sample(documents, seed=seed)


def rake(
    documents: DataFrame,
    targets: Mapping[str, Target],
    token_count: Column,
    budget: float,
    tolerance: float = 1e-3,
    max_iterations: int = 30,
) -> Mixture:
    """Fit sampling probabilities that meet each target within the relative ``tolerance``.

    Documents are never oversampled, so probabilities are capped at one and the value's other cells compensate. A
    value with too few tokens for its target is kept in full. If targets conflict, fitting runs until the error stalls
    or ``max_iterations`` is reached, and logs a warning; ``Mixture.marginals`` reports the resulting totals.
    """
    if not targets or not 0 < budget <= 1:
        raise ValueError(
            "a mixture needs a dimension, and a budget above zero and at most one"
        )
    levels = _level_columns(list(targets))
    cells = materialize(
        documents.groupBy(*levels.values()).agg(
            F.sum(F.greatest(token_count, F.lit(0))).alias("tokens")
        )
    )
    n_cells, total_tokens = cells.selectExpr(
        "count(*)", "coalesce(sum(tokens), 0)"
    ).first()
    fitted = cells.withColumn("factor", F.lit(budget))
    for dim_index, target in enumerate(targets.values()):
        target_tokens = _target_tokens(cells, dim_index, target, budget * total_tokens)
        fitted = join_null_safe(
            fitted, broadcast_if_small(target_tokens, n_cells), [f"level_{dim_index}"]
        )
    fitted, error = materialize(fitted), float("inf")
    for _ in range(max_iterations):
        fitted = fitted.withColumn("miss", F.lit(0.0))
        for dim_index in range(len(targets)):
            fitted = _rake_dimension(fitted, dim_index, n_cells)
        fitted = materialize(fitted)
        prev_error = error
        error = fitted.selectExpr("coalesce(max(miss), 0)").first()[0]
        if error <= tolerance or abs(prev_error - error) <= tolerance * error:
            break
    if error > tolerance:
        log.warning(
            "the mixture's targets can't all be met: one is still missed by %.1f%%",
            100 * error,
        )
    return Mixture(
        fitted.withColumn("probability", F.least("factor", F.lit(1.0))),
        list(targets),
        n_cells,
    )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, as a token count estimate that needs no tokenizer."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def phrase_topic(
    text: str,
    phrases: Mapping[str, Sequence[str]] = TOPIC_PHRASES,
    default: str = "general",
) -> Column:
    """Return the first topic with a phrase that occurs in the text, or ``default`` if none matches."""
    matches = (
        F.when(F.col(text).contains(phrase), topic)
        for topic, topic_phrases in phrases.items()
        for phrase in topic_phrases
    )
    return F.coalesce(*matches, F.lit(default))


def _level_columns(dimensions: Sequence[str]) -> dict[str, Column]:
    names = {
        f"level_{dim_index}": dimension
        for dim_index, dimension in enumerate(dimensions)
    }
    return {
        name: F.col(dimension).cast("string").alias(name)
        for name, dimension in names.items()
    }


def _target_tokens(
    cells: DataFrame, dim_index: int, target: Target, budget_tokens: float
) -> DataFrame:
    level = f"level_{dim_index}"
    share_map = F.create_map(
        *map(F.lit, chain.from_iterable(target.shares.items()))
    ).cast("map<string, double>")
    marginals = cells.groupBy(level).agg(F.sum("tokens").alias("tokens"))
    marginals = marginals.select(
        level,
        F.when(F.col("tokens") == 0, 0.0)
        .otherwise(F.try_element_at(share_map, F.col(level)))
        .alias("share"),
        F.pow("tokens", F.lit(target.exponent)).alias("weight"),
    )
    explicit_share, remaining_weight = marginals.selectExpr(
        "coalesce(sum(share), 0)", "sum(weight) FILTER (WHERE share IS NULL)"
    ).first()
    remaining_share = (
        max(0.0, 1 - sum(target.shares.values())) if remaining_weight else 0.0
    )
    share = F.coalesce(
        "share", F.col("weight") * (remaining_share / (remaining_weight or 1))
    ) / (explicit_share + remaining_share or 1)
    return marginals.select(level, (share * budget_tokens).alias(f"target_{dim_index}"))


def _rake_dimension(cells: DataFrame, dim_index: int, n_cells: int) -> DataFrame:
    """Run one raking step: scale the factors of each value of a dimension by its ratio of target to expected tokens.

    Cells already sampled with probability one can't contribute more, so increases are computed from uncapped cells.
    """
    level = f"level_{dim_index}"
    marginals = cells.groupBy(level).agg(
        F.expr(f"max(target_{dim_index}) AS target"),
        F.expr("sum(tokens) AS available"),
        F.expr("sum(tokens * least(factor, 1)) AS expected"),
        F.expr("sum(if(factor < 1, tokens * factor, 0)) AS raisable"),
        F.expr("min(nullif(factor, 0)) AS lowest"),
    )
    ratio = """CASE WHEN expected = 0 THEN 1
                    WHEN target >= available THEN greatest(1 / lowest, 1)
                    WHEN target > expected AND raisable > 0 THEN 1 + (target - expected) / raisable
                    ELSE target / expected END AS ratio"""
    with_ratios = join_null_safe(
        cells, broadcast_if_small(marginals.selectExpr(level, ratio), n_cells), [level]
    )
    updates = {
        "factor": F.expr("factor * ratio"),
        "miss": F.expr("greatest(miss, abs(ratio - 1))"),
    }
    return with_ratios.withColumns(updates).drop("ratio")
