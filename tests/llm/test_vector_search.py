"""Test projected and threshold vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from tenura.llm import jobs
from tenura.llm.projected_search import (
    ProjectedIndex,
    ShardTree,
    chi_square_quantile,
    nearest_neighbours,
)
from tenura.llm.specifications import HIGHEST_INNER_PRODUCTS_SQL
from tenura.llm.threshold_search import SortedLists, top_inner_products
from tests.llm.corpus import run_corpus_sql, make_documents
from tests.support import assert_same_table, collect_multiset, nearly, collect_tuples

INVALID_ROWS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]
EDGE_CASE_ROWS = [
    (904, []),
    (905, [0.0, 0.0]),
    (906, [0.5]),
    (907, [-0.0001, 0.3]),
    (907, [-0.0001, 0.3]),
    (908, [0.5, 0.0]),
]


def create_embeddings_df(spark, rows):
    return make_documents(spark, rows, "vec_id bigint, embedding array<double>")


def make_random_rows(num_rows, dimensions, seed=0):
    return list(
        enumerate(
            np.random.default_rng(seed).normal(size=(num_rows, dimensions)).tolist()
        )
    )


def cosine(one, other):
    return sum(
        x / math.hypot(*one) * (y / math.hypot(*other)) for x, y in zip(one, other)
    )


def integer_product(one, other):
    return sum(math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(one, other))


def compute_expected_top_k(rows, queries, score_fn, k):
    results = []
    for query_id, query in sorted(dict(queries).items()):
        scored = sorted(
            (-score_fn(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


def test_top_inner_products_are_exact_across_shards_with_ties_and_edge_cases(spark):
    quantized_rows = [
        (vec_id, [round(x) / 1024 for x in vector])
        for vec_id, vector in make_random_rows(300, 3)
    ]
    rows = (
        quantized_rows
        + [(500 + i, [1.0, -1.0, 0.5]) for i in range(150)]
        + EDGE_CASE_ROWS
    )
    queries = rows[::9] + EDGE_CASE_ROWS + [(999, [0.1, 0.2, 0.3, 0.4, 0.5])]
    corpus_df, queries_df = (
        create_embeddings_df(spark, base_rows + INVALID_ROWS)
        for base_rows in (rows, queries)
    )
    result_df = top_inner_products(
        corpus_df, queries_df, rows_per_shard=100, queries_per_block=20
    )
    assert sorted(collect_tuples(result_df)) == compute_expected_top_k(
        rows, queries, integer_product, 10
    )


def test_threshold_search_terminates_early():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    sorted_lists = SortedLists(np.arange(20_000), vectors)
    query = np.array([5, -3, 2])
    assert (
        sorted_lists.top(query, -1, 10)[1].tolist()
        == sorted(vectors @ query, reverse=True)[:10]
    )
    assert sorted_lists.rows_scored < 8000


def test_raises_on_potential_score_overflow(spark):
    embeddings_df = create_embeddings_df(spark, [(1, [1e9]), (2, [1.0])])
    with pytest.raises(Exception, match="lower the scale"):
        top_inner_products(embeddings_df, embeddings_df).collect()


@pytest.mark.parametrize(
    ("probability", "degrees", "value"),
    [(0.95, 16, 26.296), (0.5, 1, 0.4549), (0.99, 7, 18.475)],
)
def test_chi_square_quantile_matches_reference_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, rel=1e-4)


def test_high_confidence_search_is_exact_with_ties_and_edge_cases(spark):
    rows = (
        make_random_rows(300, 4)
        + [(500 + i, [1.0, -1.0, 0.5, 2.0]) for i in range(150)]
        + EDGE_CASE_ROWS[2:]
    )
    rows += [(910, [1e200, -3e200, 1e199]), (911, [1e-200, 2e-200, -5e-201])]
    queries = rows[::9] + rows[-6:] + [(999, [0.1, 0.2, 0.3, 0.4, 0.5])]
    corpus_df, queries_df = (
        create_embeddings_df(spark, base_rows + INVALID_ROWS + EDGE_CASE_ROWS[:2])
        for base_rows in (rows, queries)
    )
    index = ProjectedIndex.build(corpus_df, rows_per_shard=40)
    assert (
        max(count for _, count in collect_tuples(index.rows.groupBy("shard").count()))
        <= 60
    )
    actual = sorted(
        collect_tuples(
            index.search(queries_df, confidence=1 - 1e-9, queries_per_block=20)
        )
    )
    assert list(map(list, actual)) == [
        nearly(row) for row in compute_expected_top_k(rows, queries, cosine, 5)
    ]


def test_early_termination_skips_most_rows_on_clustered_data():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(400, 32)), 20, axis=0) + 0.05 * rng.normal(
        size=(8000, 32)
    )
    projections = (
        vectors
        / np.linalg.norm(vectors, axis=1, keepdims=True)
        @ rng.normal(size=(32, 16))
    )
    tree = ShardTree(np.arange(8000), vectors, projections)
    ids, _ = tree.nearest(
        vectors[0], projections[0], 0, 5, -2.0, chi_square_quantile(0.95, 16)
    )
    assert len(ids) == 5 and set(ids) < set(range(1, 20))
    assert tree.rows_verified < 400


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_search_handles_fewer_than_k_candidates_and_empty_input(spark, search):
    pair_df = create_embeddings_df(spark, [(1, [1.0, 0.0]), (2, [-1.0, 0.0])])
    empty_df = create_embeddings_df(spark, [])
    assert collect_multiset(search(pair_df, pair_df).drop("score")) == collect_multiset(
        [(1, 1, 2), (2, 1, 1)]
    )
    assert search(empty_df, pair_df).isEmpty() and search(pair_df, empty_df).isEmpty()


def test_cosine_neighbours_reaches_90_percent_recall_with_exact_scores(spark, large):
    rows = collect_tuples(
        run_corpus_sql(large, "SELECT vec_id, embedding FROM embeddings")
    )
    expected = compute_expected_top_k(
        rows,
        [row for row in rows if row[0] % 50 == 0],
        lambda a, b: np.dot(a, b) / math.hypot(*b),
        5,
    )
    actual = collect_tuples(jobs.cosine_neighbours(spark, large))
    vectors = dict(rows)
    assert len(actual) == len(expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    assert [row[3] for row in actual] == nearly(
        [cosine(vectors[row[0]], vectors[row[2]]) for row in actual]
    )


def test_highest_inner_products_matches_sql_specification(spark, large):
    actual = jobs.highest_inner_products(spark, large).toArrow()
    assert_same_table(actual, run_corpus_sql(large, HIGHEST_INNER_PRODUCTS_SQL))
