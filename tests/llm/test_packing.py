"""Tests for sequence packing: token preservation, the sum-of-squares heuristic and packing efficiency."""

import json
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenura.functions.rows import create_local_df
from tenura.llm import jobs, packing
from tenura.llm.subwords import DEFAULT_VOCABULARY, SubwordTokenizer
from tests.llm.corpus import (
    run_corpus_sql,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_multiset, collect_tuples

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
    " ",
    "　",
    "a",
    "the",
    "'s",
    "'",
    "1",
    "!",
]
FRAGMENTS += ["é", "©", "—", "霧", "\U0001f3dd", "\0", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def subwords():
    return SubwordTokenizer()


def encode_texts(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def compute_expected_pieces(rows, encode, capacity):
    for doc_id, text in rows:
        ids = np.array([*encode(text), 2], "<u4")
        end_offsets = list(range(len(ids), 0, -capacity))[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def assert_contiguous_packing(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths), sum(sequence_lengths.values())


@settings(max_examples=300, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.none()
        | strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join)
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encode, subwords, texts):
    ids, offsets = subwords.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(encode, texts))


def test_rejects_vocabulary_incompatible_with_splitting_on_spaces():
    with pytest.raises(ValueError, match="byte-level"):
        SubwordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_each_placement_minimizes_sum_of_squares():
    def sum_squared_gap_counts(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 20)

    lengths, gaps = np.random.default_rng(1).integers(1, 21, 400), [20]
    for length, sequence_id in zip(
        lengths.tolist(), packing.pack_by_sum_of_squares(lengths, 20)
    ):
        candidates = (
            [*gaps[:index], gap - length, *gaps[index + 1 :]]
            for index, gap in enumerate(gaps)
            if gap >= length
        )
        min_cost = min(map(sum_squared_gap_counts, candidates))
        gaps[sequence_id] -= length
        assert gaps[sequence_id] >= 0
        assert sum_squared_gap_counts(gaps) == min_cost
        gaps += [20] * (gaps[-1] < 20)


def test_edge_case_rows_are_split_packed_and_assembled_without_token_loss(
    spark, encode
):
    rng = random.Random(2)
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(rng, rng.randrange(80))) for doc_id in range(60)
    ]
    rows += [(100 + num_words, " a" * num_words) for num_words in (62, 63, 64, 127)]
    packed_df = packing.pack_documents(make_documents(spark, rows), capacity=64)
    assert collect_multiset(
        packed_df.drop("sequence_id", "offset")
    ) == collect_multiset(list(compute_expected_pieces(rows, encode, 64)))
    assert_contiguous_packing(packed_df, 64)
    sequences = {
        row[0]: row for row in collect_tuples(packing.assemble_sequences(packed_df))
    }
    for doc_id, ids, sequence_id, offset in collect_tuples(
        packed_df.select("doc_id", "ids", "sequence_id", "offset")
    ):
        _, doc_ids, offsets, sequence_bytes = sequences[sequence_id]
        assert (
            doc_ids[offsets.index(offset)],
            sequence_bytes[4 * offset :][: len(ids)],
        ) == (doc_id, ids)


def test_duplicate_rows_are_distributed_across_groups_with_distinct_sequence_ids(spark):
    pieces_df = create_local_df(
        spark,
        [(7, 0, 5, "old")] * 900,
        "doc_id bigint, piece int, length bigint, offset string",
    )
    packed_df = packing.place_pieces(pieces_df, capacity=10, pieces_per_group=100)
    assert 450 <= assert_contiguous_packing(packed_df, 10)[0] <= 455
    assert (
        max(
            Counter(
                sequence_id // 2 % 9
                for (sequence_id,) in collect_tuples(packed_df.select("sequence_id"))
            ).values()
        )
        < 150
    )


def test_empty_input_returns_no_pieces_and_oversized_piece_raises(spark):
    assert packing.pack_documents(make_documents(spark, [])).isEmpty()
    with pytest.raises(Exception, match="1 to 4 tokens"):
        packing.place_pieces(
            create_local_df(
                spark, [(1, 0, 5)], "doc_id bigint, piece int, length bigint"
            ),
            4,
        ).collect()


def test_job_packs_sample_corpus_within_one_percent_of_lower_bound(
    spark, medium, encode
):
    packed_df = jobs.packed_pieces(spark, medium)
    expected = compute_expected_pieces(
        collect_tuples(run_corpus_sql(medium, "SELECT doc_id, text FROM documents")),
        encode,
        1024,
    )
    assert collect_multiset(
        packed_df.drop("sequence_id", "offset")
    ) == collect_multiset([(*piece[:4], zlib.crc32(piece[4])) for piece in expected])
    num_sequences, num_tokens = assert_contiguous_packing(packed_df, 1024)
    assert num_sequences <= 1.01 * num_tokens / 1024


def test_job_computes_checksums_from_packed_token_ids(
    spark, small, encode, monkeypatch
):
    place_pieces = packing.place_pieces
    repeated_ids = F.concat("ids", "ids")
    monkeypatch.setattr(
        packing,
        "place_pieces",
        lambda *args: place_pieces(*args).withColumn("ids", repeated_ids),
    )
    expected = compute_expected_pieces(
        collect_tuples(run_corpus_sql(small, "SELECT doc_id, text FROM documents")),
        encode,
        1024,
    )
    pieces_df = jobs.packed_pieces(spark, small).drop("sequence_id", "offset")
    assert collect_multiset(pieces_df) == collect_multiset(
        [(*piece[:4], zlib.crc32(piece[4] * 2)) for piece in expected]
    )


def test_encoding_matches_reference_tokenizer_for_all_bmp_characters(subwords, encode):
    texts = [
        f"a{chr(code_point)}'s {chr(code_point)}1 \n{chr(code_point)}"
        for code_point in (*range(0xD800), *range(0xE000, 0x10000))
    ]
    assert encode_texts(subwords, texts) == list(map(encode, texts))


def test_invalid_utf8_does_not_affect_other_words(subwords, encode):
    # The invalid bytes are synthetic test data.
    texts = [b"the caf\xe9 is \xff\xfe shut", b"the shop is open"]
    assert encode_texts(subwords, texts) == [
        encode("the caf? is ?? shut"),
        encode("the shop is open"),
    ]


def test_encoding_matches_reference_tokenizer_when_ids_are_not_in_merge_order(tmp_path):
    tokenizer_config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_text("utf-8")
    )
    tokenizer_config["model"]["merges"].reverse()
    path = tmp_path / "reversed.json"
    text = generate_text(random.Random(5), 300)
    path.write_text(json.dumps(tokenizer_config))
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert encode_texts(SubwordTokenizer(str(path)), [text]) == [expected]
