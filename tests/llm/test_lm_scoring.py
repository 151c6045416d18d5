"""Tests for language model scoring: transformer numerics, training and the unigram baseline."""

import math
import random
import tracemalloc
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tenura.llm import attention, jobs, lm_scoring
from tenura.llm.attention import (
    BOUNDARY,
    FILLING,
    Lexicon,
    TransformerConfig,
    Transformer,
)
from tenura.llm.lm_scoring import CorpusModel, TrainingSchedule
from tenura.llm.subwords import SubwordTokenizer
from tenura.sources.files import Location
from tests.llm.corpus import (
    run_corpus_sql,
    make_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import collect_multiset, nearly, collect_tuples

TINY_SHAPE = TransformerConfig(
    window=6, stride=4, width=4, hidden=5, classes=8, embedded_tokens=10
)
VOCAB_SIZE = 30


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    untrained = Transformer.untrained(
        TINY_SHAPE,
        Lexicon.of(
            rng.integers(0, 50, VOCAB_SIZE),
            5,
            list(map(str, range(VOCAB_SIZE))),
            TINY_SHAPE,
        ),
    )
    weights = untrained.flat_weights()
    return untrained.with_weights(weights + 0.3 * rng.normal(size=len(weights)))


@pytest.fixture
def full_size():
    """Return a model with the default config and five batches of windows with Zipf-distributed token IDs."""
    rng = np.random.default_rng(7)
    config = TransformerConfig()
    frequencies = 1 / np.arange(1, 6001)
    ids = rng.choice(len(frequencies), 5500, p=frequencies / frequencies.sum())
    untrained = Transformer.untrained(
        config,
        Lexicon.of(
            1e6 * frequencies, 5, list(map(str, range(len(frequencies)))), config
        ),
    )
    weights = untrained.flat_weights()
    windows, _ = config.windows(ids, np.array([0, 100, 2000, len(ids)]))
    return (
        untrained.with_weights(weights + 0.1 * rng.normal(size=len(weights))),
        windows,
    )


def compute_expected_scores(training_rows, rows):
    counts = Counter(
        token for _, text in training_rows for token in [*split_words(text), None]
    )
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        denominator = counts.total() + (len(counts) + 1) / 2
        base_score = sum(
            math.log10((count + 0.5) / denominator) for count in token_counts
        )
        yield [
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            base_score,
        ]


def assert_scores_match_reference(scored_rows, training_rows, rows):
    tables = (map(list, scored_rows), compute_expected_scores(training_rows, rows))
    actual, expected = (sorted(table, key=lambda row: str(row[:3])) for table in tables)
    assert [row[:5] for row in actual] == list(map(nearly, expected))
    assert all(-math.inf < row[5] < 0 for row in actual)


def test_gradients_equal_finite_differences(model):
    windows, _ = TINY_SHAPE.windows(
        np.random.default_rng(1).integers(0, VOCAB_SIZE, 23), np.array([0, 9, 23])
    )

    def compute_loss(weights):
        return -model.with_weights(weights).log_probabilities(windows).sum() / 25

    weights = model.flat_weights()
    gradients = model.gradients(windows)
    numerical_gradients = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-5
        for step in 1e-5 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        np.concatenate([gradients[name].ravel() for name in model.weights]),
        numerical_gradients,
        atol=1e-7,
    )


def test_evaluates_only_nodes_on_path_to_target(model):
    choices = model._choices(np.ones((2, TINY_SHAPE.width)), np.array([3, 3]))
    leaf = model.lexicon.classes[3]
    assert [node for node, *_ in choices.nodes] == [0, 1 + leaf // 4, 3 + leaf // 2]


def test_training_matches_reference_adam_updates(model):
    windows, _ = TINY_SHAPE.windows(
        np.random.default_rng(5).integers(0, VOCAB_SIZE, 1000), np.array([0, 401, 1000])
    )
    weights = model.flat_weights()
    first_moment = 0
    second_moment = 0
    for step, batch in enumerate(np.split(windows, [96, 192]), 1):
        gradients = model.with_weights(weights).gradients(batch)
        gradient = np.concatenate([gradients[name].ravel() for name in model.weights])
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        learning_rate = (
            0.03 * (4 - step) / 3 * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        weights = weights - learning_rate * first_moment / (
            np.sqrt(second_moment) + 1e-6
        )
    np.testing.assert_allclose(
        model.trained(windows, 0.03).flat_weights(), weights, atol=1e-7
    )


def test_batching_nodes_with_few_targets_preserves_scores_and_gradients(
    full_size, monkeypatch
):
    model, batch = full_size[0], full_size[1][:96]
    targets = batch[:, -model.shape.stride :].ravel()
    hidden_states = np.ones((len(targets), model.shape.width))
    assert len(model._choices(hidden_states, targets).nodes) < 50
    gradients = model.gradients(batch)
    scores = model.log_probabilities(batch)
    monkeypatch.setattr(attention, "_STACKED_TARGETS", 0)
    assert len(model._choices(hidden_states, targets).nodes) > 100
    np.testing.assert_allclose(
        scores, model.log_probabilities(batch), rtol=0, atol=1e-12
    )
    for name, unbatched_gradient in model.gradients(batch).items():
        np.testing.assert_allclose(
            gradients[name], unbatched_gradient, rtol=0, atol=1e-14
        )


def test_full_size_training_with_reused_buffers_matches_reference_adam_updates(
    full_size,
):
    model, windows = full_size
    weights = model.flat_weights()
    first_moment = 0
    second_moment = 0
    for step, batch in enumerate(np.split(windows, [96, 192, 288, 384]), 1):
        gradients = model.with_weights(weights).gradients(batch)
        gradient = np.concatenate([gradients[name].ravel() for name in model.weights])
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        learning_rate = (
            0.03 * (6 - step) / 5 * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        weights = weights - learning_rate * first_moment / (
            np.sqrt(second_moment) + 1e-6
        )
    np.testing.assert_allclose(
        model.trained(windows, 0.03).flat_weights(), weights, rtol=0, atol=1e-10
    )


@pytest.mark.parametrize("frequent", [[], ["the", "unused"]])
def test_small_batches_share_one_word_lookup(frequent, monkeypatch):
    subwords = SubwordTokenizer()
    words = pa.array(frequent, pa.string())
    pack_ids = lm_scoring._packed_ids
    encoded_words = []
    lookup_table = lm_scoring._FrequentWords(
        words, np.full(len(words), 9), pack_ids(words, subwords)
    )
    text_batches = [["The zeppelin", None], [" "], [], ["zeppelin the blimp", "Blimp"]]

    def record_encoded_words(rare_words, subwords):
        encoded_words.append(rare_words.to_pylist())
        return pack_ids(rare_words, subwords)

    monkeypatch.setattr(lm_scoring, "_packed_ids", record_encoded_words)
    batches = (
        pa.record_batch({"text": pa.array(texts, pa.string())})
        for texts in text_batches
    )
    for texts, (_, result) in zip(
        text_batches,
        lm_scoring._look_up_words(batches, lookup_table, subwords),
        strict=True,
    ):
        expected = [word for text in texts for word in split_words(text)]
        assert result.table.words.take(result.places).to_pylist() == expected
        assert result.table.counts[result.places].tolist() == [
            9 * (word in frequent) for word in expected
        ]
        assert result.table.ids.take(result.places) == pack_ids(
            pa.array(expected, pa.string()), subwords
        )
    assert encoded_words == [
        [word for word in ("the", "zeppelin", "blimp") if word not in frequent]
    ]


def test_shards_are_distributed_across_tasks_and_averaged_equally(
    spark, model, monkeypatch
):
    model = model.with_weights(model.flat_weights().astype("f4"))
    average_shards = lm_scoring._average_of_shards
    calls = []
    rows = np.random.default_rng(8).integers(
        0, VOCAB_SIZE, (2100, TINY_SHAPE.window + 1), np.int32
    )

    def record_shards(initial_model, sharded_df, learning_rate):
        calls.append(
            (
                initial_model,
                lm_scoring._with_shuffle_key(sharded_df)
                .withColumn("task", F.spark_partition_id())
                .toPandas(),
            )
        )
        return average_shards(initial_model, sharded_df, learning_rate)

    monkeypatch.setattr(lm_scoring, "_average_of_shards", record_shards)
    windows_df = spark.createDataFrame(
        pa.table({"window": [row.tobytes() for row in rows]})
    )
    trained = lm_scoring._train(model, windows_df, TrainingSchedule(shard_windows=100))
    [(initial_model, assignments)] = calls
    assert sorted(assignments.groupby("task").shard.nunique()) == [3, 3, 3, 4, 4, 4]
    shards = (
        lm_scoring._to_shuffled_matrix(pa.table(shard))
        for _, shard in assignments.groupby("shard")
    )
    shard_weights = [
        initial_model.trained(shard, TrainingSchedule().later_rate).flat_weights()
        for shard in shards
    ]
    np.testing.assert_allclose(
        trained.flat_weights(),
        np.mean(shard_weights, axis=0, dtype=np.float64),
        rtol=1e-6,
    )


def test_windows_overlap_and_target_each_token_and_end_marker_once():
    offsets = np.cumsum([0, 0, 1, 3, 4, 5, 13])
    windows, window_offsets = TINY_SHAPE.windows(np.arange(26), offsets)
    for start, end, window_start, window_end in zip(
        offsets, offsets[1:], window_offsets, window_offsets[1:]
    ):
        targets = windows[window_start:window_end, -4:].ravel()
        assert targets[targets != FILLING].tolist() == [*range(start, end), BOUNDARY]
        assert windows[window_start:window_end, :3].tolist() == [
            [BOUNDARY] * 3,
            *windows[window_start : window_end - 1, -3:].tolist(),
        ]


def test_predictions_sum_to_one_and_are_causal(model):
    windows = np.tile(np.arange(7), (VOCAB_SIZE + 1, 1))
    windows[:, 4] = [*range(VOCAB_SIZE), BOUNDARY]
    earlier_log_probs, changed_log_probs, _, later_log_probs = model.log_probabilities(
        windows
    ).T
    assert np.exp(changed_log_probs).sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(earlier_log_probs) < 1e-12 and np.ptp(later_log_probs) > 1e-3


@pytest.mark.parametrize("classes", [1, 8, 9, 64])
def test_untrained_model_predicts_unigram_distribution_for_any_class_count(classes):
    config = replace(TINY_SHAPE, classes=classes)
    counts = np.arange(1, VOCAB_SIZE + 1) * 100
    untrained = Transformer.untrained(
        config, Lexicon.of(counts, 500, list(map(str, range(VOCAB_SIZE))), config)
    )
    windows, _ = config.windows(np.arange(VOCAB_SIZE), np.array([0, VOCAB_SIZE]))
    probabilities = np.exp(
        untrained.log_probabilities(windows).ravel()[: VOCAB_SIZE + 1]
    )
    np.testing.assert_allclose(
        probabilities, np.append(counts, 500) / (counts.sum() + 500), rtol=1e-3
    )


def test_scores_stay_finite_for_extreme_logits(model):
    scaled_model = model.with_weights((30 * model.flat_weights()).astype(np.float32))
    assert np.isfinite(
        scaled_model.log_probabilities(np.arange(28).reshape(4, 7))
    ).all()


def test_scoring_many_windows_uses_bounded_memory_and_matches_small_batches():
    rng = np.random.default_rng(6)
    config = TransformerConfig()
    model = Transformer.untrained(
        config,
        Lexicon.of(
            rng.integers(0, 50, VOCAB_SIZE),
            5,
            list(map(str, range(VOCAB_SIZE))),
            config,
        ),
    )
    weights = model.flat_weights()
    model = model.with_weights(
        weights + 0.1 * rng.standard_normal(len(weights), np.float32)
    )
    windows, _ = config.windows(
        rng.integers(0, VOCAB_SIZE, 43_000), np.array([0, 43_000])
    )
    tracemalloc.start()
    try:
        scores = model.log_probabilities(windows)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 11 << 20
    batched_scores = np.concatenate(
        [model.log_probabilities(batch) for batch in np.array_split(windows, 50)]
    )
    np.testing.assert_allclose(scores, batched_scores, atol=1e-5)


def test_training_windows_use_lookup_table_ids_for_frequent_words(spark, monkeypatch):
    build_lookup = lm_scoring._FrequentWords.of
    targets = []

    def build_sentinel_lookup(word_counts, limit, subwords):
        return build_lookup(word_counts, 1, subwords)._replace(
            ids=pa.array([b"\7\0\0\0"], pa.large_binary())
        )

    def record_targets(model, windows, schedule):
        targets.extend(
            np.frombuffer(windows.first().window, np.int32)[
                -TransformerConfig().stride :
            ].tolist()
        )
        return model

    monkeypatch.setattr(lm_scoring._FrequentWords, "of", build_sentinel_lookup)
    monkeypatch.setattr(lm_scoring, "_train", record_targets)
    corpus_model = CorpusModel.fit(make_documents(spark, [(0, "The zeppelin the")]))
    rare_word_ids, _ = corpus_model.subwords.value.encode(pa.array([" zeppelin"]))
    assert [target for target in targets if target != FILLING] == [
        7,
        *rare_word_ids.tolist(),
        7,
        BOUNDARY,
    ]


def test_sharded_training_learns_word_order(spark):
    rng = random.Random(2)
    phrases = [
        "the cat sat down",
        "a dog ran off",
        "the bird flew away",
        "a fish swam by",
    ]
    texts = [" ".join(rng.choices(phrases, k=30)) for _ in range(1001)]
    schedule = TrainingSchedule(shard_windows=1000, epochs=2)
    corpus_model = CorpusModel.fit(
        make_documents(spark, list(enumerate(texts[1:]))), schedule=schedule
    )
    shuffled_text = " ".join(rng.sample(texts[0].split(), 120))
    ordered_row, shuffled_row = sorted(
        corpus_model.score(
            make_documents(spark, [(0, texts[0]), (1, shuffled_text)])
        ).collect()
    )
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < ordered_row.base_score < 2 * ordered_row.score


def test_training_covers_every_token_in_large_corpus(spark, monkeypatch):
    rng = random.Random(3)
    average_shards = lm_scoring._average_of_shards
    seen_windows = set()
    texts = [
        generate_text(rng, num_words) for num_words in (0, 1, 63, 64, 65, 500, 20_000)
    ]

    def record_windows(model, sharded_df, learning_rate):
        seen_windows.update(sharded_df.toArrow()["window"].to_pylist())
        return average_shards(model, sharded_df, learning_rate)

    monkeypatch.setattr(lm_scoring, "_average_of_shards", record_windows)
    corpus_model = CorpusModel.fit(make_documents(spark, list(enumerate(texts * 150))))
    normalized_texts = pa.array(
        ["".join(f" {word}" for word in split_words(text)) for text in texts]
    )
    ids, _ = corpus_model.subwords.value.encode(normalized_texts)
    targets = np.concatenate(
        [
            np.frombuffer(window, np.int32)[-TransformerConfig().stride :]
            for window in seen_windows
        ]
    )
    assert corpus_model.tokens > 3_000_000
    assert np.count_nonzero(targets != FILLING) == len(ids) + len(texts)
    assert Counter(targets[targets != FILLING].tolist()) == Counter(
        [*ids.tolist(), *[BOUNDARY] * len(texts)]
    )


def test_stored_windows_use_less_than_half_their_in_memory_size(spark, monkeypatch):
    rng, bytes_per_window = random.Random(4), []

    def record_window_size(model, windows, schedule):
        bytes_per_window.append(
            sum(Location(spark, file).size() for file in windows.inputFiles())
            / windows.count()
        )
        return model

    monkeypatch.setattr(lm_scoring, "_train", record_window_size)
    CorpusModel.fit(
        make_documents(
            spark, [(doc_id, generate_text(rng, 1000)) for doc_id in range(100)]
        )
    )
    assert 0 < bytes_per_window[0] < (TransformerConfig().window + 1) * 4 / 2


@pytest.mark.parametrize("trained_on", [slice(0, None, 2), slice(0)])
def test_edge_case_scores_match_reference_when_word_lookup_uses_join(spark, trained_on):
    rows = make_edge_case_rows()
    corpus_model = CorpusModel.fit(make_documents(spark, rows[trained_on]))
    scored_rows = collect_tuples(
        corpus_model.score(make_documents(spark, rows), frequent_words=3)
    )
    assert_scores_match_reference(scored_rows, rows[trained_on], rows)
    duplicate_scores = [row[5] for row in scored_rows if row[1] == 41]
    assert duplicate_scores == pytest.approx([duplicate_scores[0]] * 4, rel=1e-6)
    assert corpus_model.score(make_documents(spark, [])).isEmpty()


def test_job_matches_reference_counts_and_generalises_to_held_out_documents(
    spark, medium
):
    rows = collect_tuples(run_corpus_sql(medium, "SELECT doc_id, text FROM documents"))
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id, _ in rows}
    scores = jobs.language_model_scores(spark, medium).toArrow()
    assert collect_multiset(scores.select(["doc_id", "held_out"])) == collect_multiset(
        list(held_out.items())
    )
    training_rows = [row for row in rows if not held_out[row[0]]]
    assert_scores_match_reference(
        collect_tuples(scores.drop_columns("held_out")), training_rows, rows
    )
    totals = scores.to_pandas().groupby("held_out").sum()
    mean_training_score, mean_held_out_score = totals.score / totals.n_tokens
    assert mean_held_out_score == pytest.approx(mean_training_score, rel=0.05)
    assert totals.score[True] > 1.15 * totals.base_score[True]


def test_transformer_trained_on_large_corpus_beats_unigram_baseline_on_held_out_documents(
    spark, large
):
    held_out_df = jobs.language_model_scores(spark, large).where("held_out")
    score, base_score = held_out_df.selectExpr("sum(score)", "sum(base_score)").first()
    assert score > 0.98 * base_score
