"""Tests that near-duplicate clusters match a brute-force pairwise comparison on every similarity join code path."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tenura.llm import jobs
from tenura.llm.chosen_path import LEVELS_PER_STEP, STEPS, ForestConfig
from tenura.llm.linking import find_spanning_links
from tenura.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tenura.llm.shingles import shingle_sets, minhash_signature
from tenura.llm.specifications import NEAR_DUPLICATE_CLASSES_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_table, collect_multiset, collect_tuples


def shingles_by_hand(text):
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compute_expected_clusters(rows):
    doc_shingles = [shingles_by_hand(text) for _, text in rows]
    labels = [doc_id for doc_id, _ in rows]
    for i, j in combinations(
        (
            index
            for index, (doc_id, _) in enumerate(rows)
            if doc_id is not None and doc_shingles[index]
        ),
        2,
    ):
        if labels[i] != labels[j] and 4 * len(
            doc_shingles[i] & doc_shingles[j]
        ) >= 3 * len(doc_shingles[i] | doc_shingles[j]):
            pair = labels[i], labels[j]
            labels = [min(pair) if label in pair else label for label in labels]
    return [
        (doc_id, len(shingles), label, doc_id == label)
        for (doc_id, _), shingles, label in zip(rows, doc_shingles, labels)
    ]


def make_number_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def test_hashed_shingles_preserve_set_and_intersection_sizes():
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO Words",
        "a b c d",
        "a b c d e",
        "A b c d e f",
        "a a a a a a a",
        "b a c d e",
    ]
    hashed_sets = [
        set(hashes.tolist()) for hashes in shingle_sets(pa.array(texts, pa.string()))
    ]
    reference_sets = list(map(shingles_by_hand, texts))
    assert [[len(a & b) for a in hashed_sets] for b in hashed_sets] == [
        [len(a & b) for a in reference_sets] for b in reference_sets
    ]


def test_clusters_match_reference_for_edge_cases_transitive_matches_and_threshold_boundaries(
    spark,
):
    rows = make_edge_case_rows() + [
        (1, "Two  WORDS"),
        (2, ""),
        (3, make_number_text(0, 34)),
        (4, make_number_text(0, 44)),
    ]
    rows += [(5, make_number_text(100, 133)), (6, make_number_text(100, 143))]
    rows += [
        (-(2**63), make_number_text(200, 207)),
        (2**63 - 1, make_number_text(200, 208)),
    ]
    rows += [
        (50 - step, make_number_text(1000 + 10 * step, 1100 + 10 * step))
        for step in range(30)
    ]
    actual = collect_tuples(near_duplicate_classes(make_documents(spark, rows)))
    assert collect_multiset(actual) == collect_multiset(compute_expected_clusters(rows))
    assert {
        (4, 40, 3, False),
        (6, 39, 6, True),
        (50, 96, 21, False),
        (2, 0, 2, True),
    } <= set(actual)


def test_clusters_match_reference_when_groups_exceed_leaf_and_block_limits(spark):
    rng = random.Random(3)
    original = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 60)
    variant = replace_random_words(rng, original, 0.035)
    texts = [
        replace_random_words(rng, original, rng.choice([0.005, 0.02, 0.04]))
        for _ in range(150)
    ] + [original] * 100
    texts += [replace_random_words(rng, variant, 0.005) for _ in range(40)] + [
        f"{shared_prefix} {generate_text(rng, 30)}" for _ in range(150)
    ]
    texts += [f"{text} with an ending" for text in rng.sample(texts, 80)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    clusters_df = near_duplicate_classes(
        make_documents(spark, rows), leaf_sets=8, block_shingles=8000
    )
    assert collect_multiset(clusters_df) == collect_multiset(
        compute_expected_clusters(rows)
    )


def test_near_duplicate_group_needs_one_comparison_per_member():
    comparison_counts = []
    links = find_spanning_links(
        range(1000),
        lambda member, candidates: comparison_counts.append(len(candidates))
        or candidates,
    )
    assert (sum(comparison_counts), links) == (
        999,
        {(member, 0) for member in range(1, 1000)},
    )


@pytest.mark.parametrize("recall", [0.6, 0.95])
def test_forest_meets_target_recall_at_similarity_threshold_and_max_depth(recall):
    forest = ForestConfig.for_recall(0.75, recall)
    rng = np.random.default_rng(4)
    num_pairs = 600
    shingles = rng.integers(0, 2**64, (num_pairs, 80), np.uint64)
    signatures = np.array(
        [
            minhash_signature(hashes)
            for pair_hashes in shingles
            for hashes in (pair_hashes[:70], pair_hashes[10:])
        ]
    )
    rows = np.repeat(np.arange(2 * num_pairs), forest.trees)
    nodes = np.repeat(
        rng.integers(0, 2**64, (num_pairs, forest.trees), np.uint64), 2, axis=0
    ).ravel()
    for _ in range(STEPS * LEVELS_PER_STEP):
        rows, nodes = forest.children(signatures, rows, nodes)
    has_shared_node = [
        bool(set(nodes[rows == 2 * pair]) & set(nodes[rows == 2 * pair + 1]))
        for pair in range(num_pairs)
    ]
    assert recall - 0.02 <= np.mean(has_shared_node) <= recall + 0.2


def test_deduplication_keeps_one_document_per_cluster_with_all_columns(spark):
    rows = [
        (3, "same words"),
        *[(1, "Same words")] * 2,
        (2, "others"),
        (4, None),
        (5, None),
        (None, "others"),
    ]
    df = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_multiset(
        deduplicated_df.select("doc_id", "text")
    ) == collect_multiset(rows[2:])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, medium):
    clusters = jobs.near_duplicate_classes(spark, medium).toArrow()
    assert_same_table(clusters, run_corpus_sql(medium, NEAR_DUPLICATE_CLASSES_SQL))
