"""Document-level statistics that distinguish prose from menus, spam and repetition in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tenura.llm.texts import (
    apply_text_udf,
    lengths_to_offsets,
    to_bytes_and_offsets,
    mix64,
    segment_sums,
    split_words,
)

_CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "space_share": string.whitespace,
    "full_stop_share": ".",
    "comma_share": ",;:",
    "exclamation_share": "!?",
    "separator_share": "|/\\<>[]{}",
    "symbol_share": "#$%&*+=@^_`~",
}
STATISTICS = (
    "words",
    "letter_share",
    *_CHARACTER_CLASSES,
    "mean_word_bytes",
    "short_word_share",
    "letterless_word_share",
    "open_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "distinct_pair_share",
    "words_per_line",
    "distinct_line_share",
    "closed_line_share",
)

_CLASS_OF_BYTE = np.full(256, len(_CHARACTER_CLASSES), np.uint8)
for _number, _characters in enumerate(_CHARACTER_CLASSES.values()):
    _CLASS_OF_BYTE[list(_characters.encode())] = _number
_IS_LETTER = np.isin(
    np.arange(256), [*string.ascii_letters.encode(), *range(0x80, 0x100)]
)
_SHORT_WORD_BYTES = 3
_VALUE_BITS = 36


def statistics_column() -> Column:
    """Return a struct column of ``STATISTICS`` for the ``text`` column. All fields are zero for null or empty text."""

    def compute_struct(texts: pa.Array) -> pa.Array:
        stats = compute_text_statistics(texts)
        return pa.StructArray.from_arrays(
            [stats[name].astype(np.float64) for name in STATISTICS], STATISTICS
        )

    return apply_text_udf(
        compute_struct, f"struct<{', '.join(f'{name}: double' for name in STATISTICS)}>"
    )


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return a mapping from statistic name to an array with one value per text."""
    stats = _byte_statistics(texts) | _word_statistics(texts)
    return stats | _line_statistics(texts, stats["words"])


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_bytes_and_offsets(texts)
    lengths = np.diff(offsets)
    num_classes = len(_CHARACTER_CLASSES) + 1
    bins = np.repeat(np.arange(len(texts)) * num_classes, lengths)
    bins += _CLASS_OF_BYTE[data]
    ratios = np.bincount(bins, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    ).T / np.maximum(lengths, 1)
    return dict(
        zip(_CHARACTER_CLASSES, ratios),
        letter_share=_segment_means(_IS_LETTER[data], offsets),
    )


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, offsets = split_words(texts)
    words = words.dictionary_encode()
    word_ids, (vocab_bytes, vocab_offsets) = (
        words.indices.to_numpy(),
        to_bytes_and_offsets(words.dictionary),
    )
    lengths = np.diff(vocab_offsets)
    letter_counts = segment_sums(_IS_LETTER[vocab_bytes], vocab_offsets)
    prev_word_ids = np.roll(word_ids, 1)
    prev_word_ids[offsets[:-1][np.diff(offsets) > 0]] = len(lengths)
    distinct_ratios, mode_ratios = _distinct_and_mode_ratios(word_ids, offsets)
    bigram_hashes = mix64(
        prev_word_ids.astype(np.uint64) << 32 | word_ids.astype(np.uint64)
    ) >> (64 - _VALUE_BITS)
    return {
        "words": np.diff(offsets),
        "mean_word_bytes": _segment_means(lengths[word_ids], offsets),
        "short_word_share": _segment_means(
            ((lengths <= _SHORT_WORD_BYTES) & (letter_counts > 0))[word_ids], offsets
        ),
        "letterless_word_share": _segment_means(
            (letter_counts == 0)[word_ids], offsets
        ),
        "open_word_share": _segment_means(
            _IS_LETTER[vocab_bytes[vocab_offsets[1:] - 1]][word_ids], offsets
        ),
        "distinct_word_share": distinct_ratios,
        "top_word_share": mode_ratios,
        "doubled_word_share": _segment_means(word_ids == prev_word_ids, offsets),
        "distinct_pair_share": _distinct_and_mode_ratios(bigram_hashes, offsets)[0],
    }


def _line_statistics(texts: pa.Array, word_counts: np.ndarray) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    is_nonempty = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(is_nonempty)
    offsets = lengths_to_offsets(is_nonempty)[line_lists.offsets.to_numpy()]
    data, line_offsets = to_bytes_and_offsets(lines)
    return {
        "words_per_line": word_counts / np.maximum(np.diff(offsets), 1),
        "distinct_line_share": _distinct_and_mode_ratios(
            lines.dictionary_encode().indices.to_numpy(), offsets
        )[0],
        "closed_line_share": _segment_means(
            np.isin(data[line_offsets[1:] - 1], list(b'.!?"')), offsets
        ),
    }


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segment_sums(values, offsets) / np.maximum(np.diff(offsets), 1)


def _distinct_and_mode_ratios(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's distinct count and mode count, both divided by the segment length."""
    lengths = np.diff(offsets)
    keys = np.repeat(np.arange(len(lengths)) << _VALUE_BITS, lengths) | values.astype(
        np.int64
    )
    keys, counts = np.unique(keys, return_counts=True)
    mode_counts = np.zeros(len(lengths), np.int64)
    np.maximum.at(mode_counts, keys >> _VALUE_BITS, counts)
    return np.bincount(keys >> _VALUE_BITS, minlength=len(lengths)) / np.maximum(
        lengths, 1
    ), mode_counts / np.maximum(lengths, 1)
