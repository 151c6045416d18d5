"""Test rendezvous sharding for weighted distribution, minimal data movement and contiguous slots."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from tenura.llm import jobs, sharding
from tests.llm.corpus import run_corpus_sql, make_documents, make_edge_case_rows
from tests.support import collect_multiset, get_physical_plan, collect_tuples


def compute_expected_shard(key, weights):
    def compute_score(shard):
        key_hash = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
        seed = xxhash.xxh64_intdigest(key_hash.to_bytes(8, "little"), 42)
        uniform = (
            (xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed) >> 12) + 0.5
        ) / 2**52
        return math.log(uniform) / weights[shard]

    return max(weights, key=compute_score)


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(collect_tuples(sharded_df.select("shard", "slot"))):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_shard_assignment_matches_reference_and_weights(spark):
    weights = {0: 1.0, 3: 2.0, 7: 5.0}
    sharded_df = sharding.assign_shards(
        spark.range(-8000, 8000), "id", weights | {9: 0}
    )
    shard_by_key = dict(collect_tuples(sharded_df.select("id", "shard")))
    assert shard_by_key == {
        key: compute_expected_shard(key, weights) for key in range(-8000, 8000)
    }
    assert Counter(shard_by_key.values()) == pytest.approx(
        {0: 2000, 3: 4000, 7: 10_000}, rel=0.06
    )
    assert_contiguous_slots(sharded_df)


@pytest.mark.parametrize(
    ("after", "column", "share"),
    [
        (11, "to_shard", 1 / 11),
        (dict.fromkeys(range(1, 10), 1.0), "from_shard", 1 / 10),
        (dict.fromkeys(range(10), 1.0) | {4: 2.0}, "to_shard", 2 / 11 - 1 / 10),
    ],
)
def test_resharding_moves_rows_only_to_or_from_changed_shard(
    spark, after, column, share
):
    move_counts = collect_multiset(
        sharding.shard_moves(spark.range(30_000), "id", 10, after).select(column)
    )
    assert list(move_counts.values()) == [pytest.approx(30_000 * share, rel=0.06)]


def test_edge_case_and_hot_key_rows_get_unique_slots(spark):
    documents_df = make_documents(
        spark,
        make_edge_case_rows()
        + [(5, "copy")] * 3000
        + [(doc_id, None) for doc_id in range(1000)],
    )
    sharded_df = sharding.assign_shards(documents_df, "doc_id", 4)
    assert collect_multiset(sharded_df.drop("shard", "slot")) == collect_multiset(
        documents_df.drop("shard", "slot")
    )
    assert (
        sharded_df.select("doc_id", "shard").distinct().count()
        == documents_df.select("doc_id").distinct().count()
    )
    assert_contiguous_slots(sharded_df)
    assert sharding.assign_shards(make_documents(spark, []), "doc_id", 4).isEmpty()


@pytest.mark.parametrize("shards", [0, {}, {0: 0}, {0: 1, 1: -1}, {0: math.inf}])
def test_rejects_invalid_shard_weights(spark, shards):
    with pytest.raises(ValueError, match="weights"):
        sharding.rendezvous_shard("id", shards)


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = sharding.assign_shards(spark.range(500), "id", 3)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(*sharded_df.columns)
    ) == collect_multiset(sharded_df)


def test_document_shards_lists_all_documents_without_python_udfs(spark, medium):
    result_df = jobs.document_shards(spark, medium)
    current_weights, expanded_weights = (
        dict.fromkeys(range(num_shards), 1.0) for num_shards in (40, 41)
    )
    expected = [
        (
            key,
            len(text) + 16,
            zlib.crc32(text),
            "key",
            compute_expected_shard(key, current_weights),
            compute_expected_shard(key, expanded_weights),
        )
        for key, text in collect_tuples(
            run_corpus_sql(medium, "SELECT doc_id, encode(text) FROM documents")
        )
    ]
    assert collect_multiset(result_df.drop("slot")) == collect_multiset(expected)
    assert_contiguous_slots(result_df)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_document_shards_computes_size_and_checksum_from_sharded_text(
    spark, small, monkeypatch
):
    original_assign = sharding.assign_shards
    monkeypatch.setattr(
        sharding,
        "assign_shards",
        lambda *args: original_assign(*args).withColumn("text", F.repeat("text", 2)),
    )
    texts = collect_tuples(
        run_corpus_sql(small, "SELECT doc_id, encode(text || text) FROM documents")
    )
    result_df = jobs.document_shards(spark, small).select(
        "doc_id", "size", "text_crc32"
    )
    assert collect_multiset(result_df) == collect_multiset(
        [(key, len(text) + 16, zlib.crc32(text)) for key, text in texts]
    )
