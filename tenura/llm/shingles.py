"""Word shingling and fixed-length MinHash signatures for text."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from tenura.llm.texts import (
    apply_text_udf,
    mix64,
    sorted_distinct,
    split_words,
    word_hashes,
)

SHINGLE_WORDS = 5
NUM_PERMUTATIONS = 256
SIGNATURE_DTYPE = np.dtype("<u2")
PROBE_BITS = 32

_PERMUTATIONS = (
    mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32)[
        :, None
    ]
    | 1
)
_SHINGLES_PER_STEP = 1024


def shingle_sets(
    texts: pa.Array, shingle_size: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words produces one shingle, or none if it has no words.
    """
    words, offsets = split_words(texts)
    # Zero-pad each text so that shingles never cross text boundaries.
    padded = np.insert(word_hashes(words), np.repeat(offsets[1:], shingle_size - 1), 0)
    hashes = np.zeros(max(len(padded) - shingle_size + 1, 0), np.uint64)
    for shift in range(shingle_size):
        hashes = mix64(hashes + padded[shift : shift + len(hashes)])
    sets = []
    for text_idx, (start, end) in enumerate(pairwise(offsets.tolist())):
        padded_start = start + text_idx * (shingle_size - 1)
        sets.append(
            sorted_distinct(
                hashes[
                    padded_start : padded_start
                    + max(end - start - shingle_size + 1, end > start)
                ]
            )
        )
    return sets


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the set's minimum hash under each of ``NUM_PERMUTATIONS`` permutations, XOR-folded to 16 bits.

    The probability that two signatures match at a given position is the Jaccard similarity of their sets.
    """
    hashes = shingles.astype(np.uint32)
    min_hashes = np.full(NUM_PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        np.minimum(
            min_hashes,
            (_PERMUTATIONS * hashes[start : start + _SHINGLES_PER_STEP]).min(axis=1),
            out=min_hashes,
        )
    return (min_hashes ^ (min_hashes >> 16)).astype(SIGNATURE_DTYPE)


def sketch_column(shingle_size: int = SHINGLE_WORDS) -> Column:
    """Build a struct column with the shingle count, 128-bit digest, MinHash signature and probe of each ``text``.

    The probe packs one hashed bit from each of the first ``PROBE_BITS`` signature values.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_size)
        signatures = np.array(
            [minhash_signature(shingles) for shingles in sets], SIGNATURE_DTYPE
        ).reshape(-1, NUM_PERMUTATIONS)
        bits = (mix64(signatures[:, :PROBE_BITS].astype(np.uint64)) & 1).astype(
            np.int64
        )
        fields = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "signature": pa.array(
                (signature.tobytes() for signature in signatures), pa.binary()
            ),
            "probe": pa.array((bits << np.arange(PROBE_BITS)).sum(axis=1)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return apply_text_udf(
        compute_sketches,
        "struct<n_shingles: long, digest: binary, signature: binary, probe: long>",
    )
