"""Tests for raking: target marginals, agreement with a reference fit and the sampled distribution."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenura.llm import jobs
from tenura.llm.mixing import Target, mix_to_targets, phrase_topic, rake, word_count
from tests.llm.corpus import make_documents, make_edge_case_rows, split_words
from tests.support import collect_multiset, get_physical_plan, collect_tuples

SCHEMA = "doc_id bigint, source string, lang string, topic string, words bigint"
TARGETS = {
    "source": Target(exponent=0),
    "lang": Target({"en": 0.5, "de": 0.3}),
    "topic": Target({"a": 0.4, "b": 0.6}),
}


def make_skewed_rows(num_rows):
    rng, rows = random.Random(1), []
    for doc_id in range(num_rows):
        source = rng.choice(["web", "web", "web", "books", None])
        lang = rng.choice(["en"] * (4 if source == "web" else 1) + ["de", None])
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.choice("ab" if lang == "en" else "abb"),
                rng.randrange(1, 200),
            )
        )
    return rows


def marginals(mixture):
    return {row[:2]: row[2:] for row in collect_tuples(mixture.marginals())}


def test_probabilities_match_reference_fit_and_sample_meets_targets(spark):
    rows = make_skewed_rows(30_000)
    levels = [["web", "books", None], ["en", "de", None], ["a", "b"]]
    shares = [np.full(3, 1 / 3), np.array([0.5, 0.3, 0.2]), np.array([0.4, 0.6])]
    available_words = np.zeros((3, 3, 2))
    for _, *values, num_words in rows:
        available_words[tuple(map(list.index, levels, values))] += num_words
    fitted_words = available_words.copy()
    budget = 0.3 * available_words.sum()
    for axis in [0, 1, 2] * 100:
        view = np.moveaxis(fitted_words, axis, -1)
        view *= shares[axis] * budget / view.sum(axis=(0, 1))
    df = make_documents(spark, rows, SCHEMA)
    sample = (
        rake(df, TARGETS, F.col("words"), 0.3, tolerance=1e-5).sample(df).toPandas()
    )
    for *values, probability in (
        sample[[*TARGETS, "probability"]].drop_duplicates().itertuples(index=False)
    ):
        assert probability == pytest.approx(
            (fitted_words / available_words)[tuple(map(list.index, levels, values))],
            rel=1e-4,
        )
    for dimension, values, target_shares in zip(TARGETS, levels, shares):
        sampled_words = [
            sample.words[sample[dimension].fillna("") == (value or "")].sum()
            for value in values
        ]
        np.testing.assert_allclose(sampled_words, target_shares * budget, rtol=0.08)


def test_underrepresented_category_is_fully_sampled_and_zero_target_category_is_dropped(
    spark,
):
    rows = [(doc_id, "web", "en", "a", 10) for doc_id in range(100)] + [
        (100, "rare", "en", "a", 5)
    ]
    df = make_documents(
        spark,
        [*rows, (101, "spam", "en", "a", 5), (102, "blank", "en", "a", None)],
        SCHEMA,
    )
    source_target = Target({"web": 0.4, "rare": 0.4, "spam": 0.0, "absent": 0.2})
    mixture = rake(df, {"source": source_target}, F.col("words"), 0.5)
    assert marginals(mixture) == {
        ("source", "web"): (1000, pytest.approx(252.5), pytest.approx(252.5)),
        ("source", "rare"): (5, pytest.approx(252.5), 5),
        ("source", "spam"): (5, 0, 0),
        ("source", "blank"): (0, 0, 0),
    }


def test_other_cells_compensate_for_fully_sampled_cell(spark, caplog):
    words_per_cell = {
        ("books", "de"): 100,
        ("books", "en"): 100,
        ("web", "de"): 300,
        ("web", "en"): 1500,
    }
    df = make_documents(
        spark,
        [(1, *cell, "a", num_words) for cell, num_words in words_per_cell.items()],
        SCHEMA,
    )
    mixture = rake(
        df,
        {"source": Target({"books": 0.2}), "lang": Target({"de": 0.4})},
        F.col("words"),
        0.4,
    )
    assert mixture.cells.where("probability = 1").count() == 1
    assert all(
        expected == pytest.approx(target, rel=2e-3)
        for _, target, expected in marginals(mixture).values()
    )
    assert "can't all be met" not in caplog.text


def test_conflicting_targets_log_warning(spark, caplog):
    df = make_documents(
        spark, [(1, "web", "en", "a", 100), (2, "books", "de", "a", 100)], SCHEMA
    )
    rake(
        df,
        {"source": Target({"web": 0.8}), "lang": Target({"en": 0.2})},
        F.col("words"),
        0.5,
    )
    assert "can't all be met" in caplog.text


def test_sampling_preserves_edge_case_rows_and_is_independent_of_partitioning(spark):
    df = make_documents(spark, make_edge_case_rows()).withColumn(
        "topic", phrase_topic("text", {"counting": ["two", "42"]})
    )
    assert all(
        count == len(split_words(text))
        for text, count in collect_tuples(df.select("text", word_count("text")))
    )
    assert collect_multiset(df.select("topic"))["counting",] == 2
    full_sample_df = mix_to_targets(
        df, {"topic": Target()}, word_count("text"), budget=1.0
    )
    assert collect_multiset(full_sample_df.drop("probability")) == collect_multiset(
        df.drop("probability")
    )
    mixture = rake(df, {"topic": Target()}, word_count("text"), budget=0.5)
    assert collect_multiset(mixture.sample(df).select("doc_id")) == collect_multiset(
        mixture.sample(df.coalesce(1)).select("doc_id")
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_to_targets(
        make_documents(spark, [], SCHEMA), TARGETS, F.col("words"), 0.5
    ).isEmpty()


def test_job_downsamples_largest_source_without_python_udfs(spark, large):
    mixed_df = jobs.mixed_documents(spark, large)
    assert "Python" not in get_physical_plan(
        mixed_df
    ) and "Arrow" not in get_physical_plan(mixed_df)
    before, after = (
        df.select("source", "lang", word_count("text").alias("words")).toPandas()
        for df in (jobs.read_corpus_table(spark, large, "documents"), mixed_df)
    )
    assert after.words.sum() == pytest.approx(0.5 * before.words.sum(), rel=0.05)
    assert after.words[after.lang == "en"].sum() == pytest.approx(
        0.5 * after.words.sum(), rel=0.06
    )
    target_weights = before.groupby("source").words.sum() ** 0.5
    shares = after.groupby("source").words.sum() / after.words.sum()
    np.testing.assert_allclose(shares, target_weights / target_weights.sum(), atol=0.02)
