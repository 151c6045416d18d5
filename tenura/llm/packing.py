"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

A gap is the remaining capacity of an open sequence. Each piece is assigned to the sequence that minimises the sum of
squared counts in the histogram of gap sizes. This keeps gaps of every size available, so most pieces find an exact
fit. The heuristic only reads the histogram, so the cost per piece is independent of the number of open sequences.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.rows import broadcast_if_small
from tenura.llm.runtime import prepare_workers, broadcast_model, repartition_by_keys
from tenura.llm.subwords import TOKEN_ID_DTYPE, SubwordTokenizer
from tenura.llm.texts import iter_chunks, lengths_to_offsets, segment_positions
from tenura.sources.scratch import materialize

CAPACITY = 1024
END_OF_DOCUMENT = 2
# Groups of this size leave about 0.3% of sequence capacity unused.
PIECES_PER_GROUP = 32_768

_NO_GAP_SENTINEL = np.iinfo(np.int64).max


def pack_documents(
    documents: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning ``tokenize_into_pieces`` rows with ``sequence_id`` and ``offset``."""
    return place_pieces(
        tokenize_into_pieces(documents, capacity, end_id, vocabulary), capacity
    )


def tokenize_into_pieces(
    documents: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into pieces of ``capacity`` tokens; the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Null or empty text produces only ``end_id``. Every row is treated as a
    document, including duplicates and rows with a null id. Text length is unlimited. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("the capacity has to be positive")
    tokenizer = broadcast_model(documents.sparkSession, SubwordTokenizer(vocabulary))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            ids, offsets = tokenizer.value.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            row_idx, piece_idx = segment_positions(-(-token_counts // capacity))
            first_lengths = (token_counts[row_idx] - 1) % capacity + 1
            lengths = np.where(piece_idx == 0, first_lengths, capacity)
            buffers = [
                None,
                pa.py_buffer(lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": first_lengths + piece_idx * capacity - lengths,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(lengths), buffers
                    ).cast(pa.binary()),
                }
            )

    texts_df = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return texts_df.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def place_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and a contiguous ``offset`` within it.

    A full-length piece gets its own sequence and is never shuffled. The lengths of the remaining pieces, including
    duplicate rows, are hash-partitioned into groups of about ``pieces_per_group``, each packed by one task. Ties on
    length are broken by id. Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved.
    Empty input returns no rows. A length outside 1 to ``capacity`` raises an error.
    """
    prepare_workers(pieces.sparkSession)
    # ``offset`` temporarily holds a unique row id until the piece is assigned to a sequence.
    pieces_df = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            "offset", F.monotonically_increasing_id()
        )
    )
    is_full = F.col("length").eqNullSafe(capacity)
    partial_df = pieces_df.where(~is_full)
    num_partial = partial_df.count()
    num_groups = max(1, ceil(num_partial / pieces_per_group))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in ("doc_id", "piece", "row")),
            ]
        )
        lengths = group["length"].fill_null(0).to_numpy().astype(np.int64)
        if lengths[0] > capacity or lengths[-1] < 1:
            raise ValueError(f"pieces have to be 1 to {capacity} tokens long")
        local_ids = pack_lengths(lengths, capacity)
        sequence_ids = 2 * (local_ids * num_groups + group["group"].to_numpy())
        return pa.table(
            {
                "row": group["row"],
                "sequence": sequence_ids,
                "place": _offsets_within_sequences(local_ids, lengths),
            }
        )

    bucketed_df = partial_df.selectExpr(
        "doc_id",
        "piece",
        "length",
        "offset AS row",
        f"pmod(xxhash64(offset), {num_groups}) AS group",
    )
    assignments_df = (
        repartition_by_keys(bucketed_df, "group")
        .groupBy("group")
        .applyInArrow(pack_group, "row long, sequence long, place long")
    )
    passthrough_cols = [pieces_df[f"`{name}`"] for name in pieces_df.columns[:-1]]
    packed_df = partial_df.join(
        broadcast_if_small(assignments_df, num_partial),
        partial_df["offset"] == assignments_df["row"],
    )
    packed_df = packed_df.select(
        *passthrough_cols,
        assignments_df["sequence"].alias("sequence_id"),
        assignments_df["place"].alias("offset"),
    )
    # Packed sequences get even ids and full-length pieces get odd ids, so they never collide.
    return packed_df.union(
        pieces_df.where(is_full).select(
            *passthrough_cols, 2 * F.col("offset") + 1, F.lit(0)
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus per-piece ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("part"))
    return sequences_df.selectExpr(
        "sequence_id",
        "part.doc_id AS doc_ids",
        "part.offset AS offsets",
        "aggregate(part.ids, X'', (whole, ids) -> concat(whole, ids)) AS ids",
    )


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin-pack the lengths and return a zero-based sequence id for each.

    The sum-of-squares heuristic leaves some sequences underfilled, so those are repacked over several passes with an
    increasing gap tolerance. The result of a pass is kept unless it uses more sequences.
    """
    sequence_ids = pack_by_sum_of_squares(lengths, capacity)
    for gap_tolerance in (
        0,
        *(1 << power for power in range((capacity // 16).bit_length())),
    ):
        is_underfilled = np.bincount(sequence_ids, lengths) < capacity - gap_tolerance
        repack_mask = is_underfilled[sequence_ids]
        repacked_ids = pack_by_sum_of_squares(lengths[repack_mask], capacity)
        if repacked_ids.max(initial=0) < is_underfilled.sum():
            sequence_ids[repack_mask] = repacked_ids + len(is_underfilled)
            sequence_ids = np.unique(sequence_ids, return_inverse=True)[1]
    return sequence_ids


def pack_by_sum_of_squares(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily pack the lengths in order and return their sequence ids. Ties go to the fullest sequence."""
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap: list[list[int]] = [[] for _ in gap_counts]
    sequence_ids = np.empty(len(lengths), np.int64)
    num_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        # Change in the sum of squares for each resulting gap: the first entry is an exact fit, the last a new sequence.
        cost_deltas = 2 * (
            gap_counts[: capacity - length + 1] - gap_counts[length:] + 1
        )
        cost_deltas[0] = 1 - 2 * gap_counts[length]
        cost_deltas[gap_counts[length:] == 0] = _NO_GAP_SENTINEL
        cost_deltas[-1] = 2 * gap_counts[capacity - length] + 1
        remaining_gap = int(cost_deltas.argmin())
        if remaining_gap + length == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[remaining_gap + length].pop()
            gap_counts[remaining_gap + length] -= 1
        if remaining_gap:
            sequences_by_gap[remaining_gap].append(sequence_id)
            gap_counts[remaining_gap] += 1
        sequence_ids[i] = sequence_id
    return sequence_ids


def _offsets_within_sequences(
    sequence_ids: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    order = np.argsort(sequence_ids, kind="stable")
    starts = lengths_to_offsets(lengths[order])[:-1]
    offsets = np.empty_like(starts)
    offsets[order] = (
        starts - starts[np.searchsorted(sequence_ids[order], sequence_ids[order])]
    )
    return offsets
