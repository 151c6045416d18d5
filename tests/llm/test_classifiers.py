"""Tests for the quality and toxicity classifiers: numerical correctness, held-out accuracy and edge cases."""

import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tenura.llm import jobs
from tenura.llm.kneser_ney import BYTES, WORDS, ClassModels
from tenura.llm.quality import fit_quality_rules
from tenura.llm.text_statistics import STATISTICS, compute_text_statistics
from tenura.llm.toxicity import fit_toxicity_model
from tenura.llm.training import sample_labelled_texts, fit_lasso_logistic, sigmoid
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_multiset, get_physical_plan, collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
FIT_FUNCTIONS = [fit_quality_rules, fit_toxicity_model]


def make_labelled_corpus(seed, size):
    """Build (id, text, quality, toxic) rows. Toxic words are a synthetic stem with random suffixes."""
    rng, rows = random.Random(seed), []
    for doc_id in range(size):
        words, category = (
            generate_text(rng, rng.randint(40, 200)).split(" "),
            doc_id % 8,
        )
        if category == 0:
            uppercase_words = [f"{word.upper()}!!" for word in words]
            menu_words = [f"{word} |" for word in words]
            words = rng.choice([words[:2] * 40, uppercase_words, menu_words])
        elif category == 1:
            words[::25] = [
                f"zorgl{rng.choice('abcdefghij')}{rng.choice('klmnop')}"
                for _ in words[::25]
            ]
        rows.append((doc_id, " ".join(words), int(category != 0), int(category == 1)))
    return rows


def make_training_tables(spark, rows):
    return make_documents(spark, [row[:2] for row in rows]), make_documents(
        spark, [(row[0], *row[2:]) for row in rows], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def models(spark):
    rows = (
        make_labelled_corpus(1, 300)
        + [(*row, None, None) for row in make_edge_case_rows()]
        + [(8000, None, 0, 0)]
    )
    return {fit: fit(*make_training_tables(spark, rows)) for fit in FIT_FUNCTIONS}


def test_lasso_meets_optimality_conditions_and_is_sparse():
    rng = np.random.default_rng(0)
    features = (rng.random((60, 2000)) < 0.3).astype(np.float64)
    targets = (
        rng.random(2000) < sigmoid(3 * features[0] - 2 * features[1] - 1)
    ).astype(np.float64)
    intercept, weights = fit_lasso_logistic(features, targets, 0.01, tolerance=1e-12)
    errors = sigmoid(intercept + weights @ features) - targets
    gradients = features @ errors / 2000
    assert abs(errors.mean()) < 1e-6
    np.testing.assert_allclose(
        gradients[weights != 0], -0.01 * np.sign(weights[weights != 0]), atol=1e-6
    )
    assert np.abs(gradients[weights == 0]).max() <= 0.01
    assert weights[0] > 2 and weights[1] < -1 and np.count_nonzero(weights) < 10


def test_text_statistics_match_expected_values_regardless_of_batching():
    texts = ["Go go GO, 12 | stop.\n\nend\nend", *EDGE_CASE_TEXTS]
    batch_stats = compute_text_statistics(pa.array(texts, pa.string()))
    expected = {
        "words": 8,
        "distinct_word_share": 6 / 8,
        "top_word_share": 2 / 8,
        "doubled_word_share": 2 / 8,
    }
    expected |= {
        "capital_share": 3 / 29,
        "letterless_word_share": 2 / 8,
        "distinct_line_share": 2 / 3,
    }
    assert {name: batch_stats[name][0] for name in expected} == pytest.approx(expected)
    assert not any(batch_stats[name][1] or batch_stats[name][2] for name in STATISTICS)
    for index, text in enumerate(texts):
        single_stats = compute_text_statistics(pa.array([text], pa.string()))
        assert [single_stats[name][0] for name in STATISTICS] == [
            batch_stats[name][index] for name in STATISTICS
        ]


def test_compiled_expression_sums_weights_of_matching_rules(spark, models):
    rules = models[fit_quality_rules]
    rows = make_labelled_corpus(2, 40)
    statistics = compute_text_statistics(pa.array([row[1] for row in rows]))
    values = [statistics[name] for name in STATISTICS]
    rule_matches = [
        np.all([condition.holds(values) for condition in rule], axis=0)
        for rule in rules.weights
    ]
    margins = np.dot(list(rules.weights.values()), rule_matches)
    scored_df = rules.score(make_training_tables(spark, rows)[0])
    assert [
        score
        for _, score in sorted(collect_tuples(scored_df.select("doc_id", "score")))
    ] == pytest.approx(sigmoid(rules.intercept + margins))
    assert 0 < len(rules.describe()) < 25
    assert (
        get_physical_plan(scored_df.where("predicted = 1")).count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize(("alphabet", "count"), [(BYTES, 14), (WORDS, 3)])
def test_ngrams_ignore_case_punctuation_repetition_and_adjacent_texts(alphabet, count):
    texts = ["... Go, ÉH! go éh go éh go éh", "go éh go éh go éh", *EDGE_CASE_TEXTS]
    ngrams, offsets = alphabet.ngrams(pa.array(texts, pa.string()))
    batch_ngrams = [
        text_ngrams.tolist() for text_ngrams in np.split(ngrams, offsets[1:-1])
    ]
    assert batch_ngrams == [
        alphabet.ngrams(pa.array([text], pa.string()))[0].tolist() for text in texts
    ]
    assert batch_ngrams[0] == batch_ngrams[1] and 0 < len(batch_ngrams[0]) <= count


def test_class_model_probabilities_sum_to_one_for_seen_and_unseen_contexts():
    rows = make_labelled_corpus(3, 80)
    ngrams, offsets = BYTES.ngrams(pa.array([row[1] for row in rows]))
    unique_ngrams, ngram_indices = np.unique(ngrams, return_inverse=True)
    counts = np.zeros((len(unique_ngrams), 2), np.int64)
    np.add.at(
        counts,
        (ngram_indices, np.repeat([row[3] for row in rows], np.diff(offsets))),
        1,
    )
    class_models = ClassModels.fit(BYTES, unique_ngrams, counts)
    for context in (b" zorg", b"n er ", b"qqqan", b"qqqqq"):
        continuations = int.from_bytes(context) << 8 | np.arange(256)
        np.testing.assert_allclose(
            np.exp(class_models.log_probabilities(continuations)).sum(axis=0),
            1,
            rtol=1e-5,
        )
    (new_suffix_log_ratio, unseen_log_ratio), _ = class_models.log_ratios(
        pa.array(["Zorglxyz!", "qwkj"])
    )
    assert new_suffix_log_ratio > 10 and unseen_log_ratio <= 0


@pytest.mark.parametrize(("fit", "column"), list(zip(FIT_FUNCTIONS, (2, 3))))
def test_classifies_unseen_documents_correctly(spark, models, fit, column):
    rows = make_labelled_corpus(4, 160)
    predictions_df = (
        models[fit]
        .score(make_training_tables(spark, rows)[0])
        .select("doc_id", "predicted")
    )
    assert collect_multiset(predictions_df) == collect_multiset(
        [(row[0], row[column]) for row in rows]
    )


def test_scoring_does_not_truncate_long_texts(spark, models):
    prefix = generate_text(random.Random(5), 50_000)
    toxic_suffix = " ".join(f"{word} zorgl{word}" for word in prefix.split()[:20_000])
    df = make_documents(
        spark,
        [
            (0, prefix),
            (1, f"{prefix} {toxic_suffix}"),
            (2, prefix + " BUY!!" * 900_000),
        ],
    )
    quality, toxicity = (
        dict(collect_tuples(models[fit].score(df).select("doc_id", "score")))
        for fit in FIT_FUNCTIONS
    )
    assert quality[2] < quality[0] and toxicity[1] > toxicity[0]


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_edge_case_scores_depend_only_on_text(spark, models, fit):
    df = make_documents(spark, make_edge_case_rows())
    scored_df = models[fit].score(df)
    assert collect_multiset(scored_df.drop("score", "predicted")) == collect_multiset(
        df.drop("score", "predicted")
    )
    scores = {
        (text or "", score)
        for text, score in collect_tuples(scored_df.select("text", "score"))
    }
    assert len(scores) == len({text for text, _ in scores})
    assert all(0 <= score <= 1 for _, score in scores)
    assert models[fit].score(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
@pytest.mark.parametrize(
    ("rows", "score"), [([], 1 / 2), ([(1, "a", 1, 1), (2, "b", 1, 1)], 3 / 4)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, fit, rows, score
):
    scored_df = fit(*make_training_tables(spark, rows)).score(
        make_documents(spark, [(1, "a"), (2, None)])
    )
    assert collect_tuples(scored_df.select("score")) == [(pytest.approx(score),)] * 2


def test_sample_respects_limit_and_excludes_invalid_or_conflicting_labels(spark):
    rows = [
        (1, "kept", 1, 0),
        (1, "kept", 1, 0),
        (2, "kept", 1, 0),
        (3, None, 0, 0),
        (4, "unlabelled", None, 0),
    ]
    rows += [
        (5, "disputed", 0, 0),
        (5, "disputed", 1, 0),
        (6, "unknown label", 7, 0),
        (None, "nameless", 1, 0),
    ]
    assert collect_multiset(
        sample_labelled_texts(*make_training_tables(spark, rows), "quality", 100)
    ) == collect_multiset([("kept", 1), ("", 0)])
    assert (
        sample_labelled_texts(
            *make_training_tables(spark, make_labelled_corpus(6, 50)), "quality", 20
        ).count()
        == 20
    )


def test_toxic_near_duplicates_do_not_cause_false_positives_on_benign_words(spark):
    benign_text = "queen waves over vexy yew wax query"
    original = f"{make_labelled_corpus(7, 2)[1][1]} {benign_text}"
    near_duplicates = [
        (1000 + index, f"{original} {index}", 1, 1) for index in range(40)
    ]
    model = fit_toxicity_model(
        *make_training_tables(spark, make_labelled_corpus(1, 300) + near_duplicates)
    )
    assert (
        model.score(
            make_documents(
                spark, [(0, f"{generate_text(random.Random(8), 40)} {benign_text}")]
            )
        )
        .first()
        .predicted
        == 0
    )


def test_toxicity_model_stays_accurate_with_ngram_limit(spark):
    corpus = make_training_tables(spark, make_labelled_corpus(1, 300))
    model = fit_toxicity_model(*corpus, max_ngrams=2000)
    assert 1000 < len(model.pairs[0].levels[-1].grams.keys) <= 2000
    assert model.score(corpus[0]).where("predicted <> int(doc_id % 8 = 1)").isEmpty()


def test_rare_toxic_term_is_retained_among_over_a_million_ngrams(spark):
    # The random letters and the toxic term are synthetic test data.
    rng = random.Random(9)
    texts = [
        "".join(rng.choices(string.ascii_lowercase, k=100_000)) for _ in range(11)
    ] + ["zörglü"]
    rows = [(doc_id, text, 1, int(doc_id == 11)) for doc_id, text in enumerate(texts)]
    levels = fit_toxicity_model(*make_training_tables(spark, rows)).pairs[0].levels
    ngrams, _ = BYTES.ngrams(pa.array(texts))
    assert len(levels) == BYTES.order and len(levels[-1].grams.keys) > 1_000_000
    for order, level in enumerate(levels, 1):
        np.testing.assert_array_equal(
            level.grams.keys, np.unique(BYTES.suffix(ngrams, order))
        )


JOBS = [(jobs.quality_scores, "quality", 5, 0), (jobs.toxicity_scores, "toxic", 3, 1)]


@pytest.mark.parametrize(("job", "label", "folds", "held_out"), JOBS)
def test_jobs_are_accurate_on_held_out_documents(
    spark, large, job, label, folds, held_out
):
    scores = job(spark, large).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % folds == held_out for doc_id in scores.doc_id
    ]
    labelled_scores = scores[scores.held_out].merge(
        run_corpus_sql(large, "FROM labels").to_pandas()
    )
    assert (labelled_scores.predicted == labelled_scores[label]).mean() >= 0.97


@pytest.mark.parametrize(("job", "label", "folds", "held_out"), JOBS)
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, small, tmp_path, job, label, folds, held_out
):
    labels = run_corpus_sql(small, "FROM labels").to_pandas()
    labels.loc[
        [zlib.crc32(b"%d" % doc_id) % folds == held_out for doc_id in labels.doc_id],
        label,
    ] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    text_only_documents = run_corpus_sql(
        small, "SELECT doc_id, text FROM documents ORDER BY text"
    )
    pq.write_table(text_only_documents, tmp_path / "documents.parquet")
    assert collect_multiset(job(spark, str(tmp_path))) == collect_multiset(
        job(spark, small)
    )
