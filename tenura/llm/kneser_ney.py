"""Two Kneser-Ney language models, for a negative and a positive class, estimated from pooled counts.

Independent models would differ mostly by noise, since the positive class is small and most n-grams are rare. Counts
and continuation counts are therefore pooled over both classes, discounted as usual, and then split between the
classes. An n-gram's observed split is weighted by the evidence that it is typical of the positive class; the
remaining weight backs off to the split of its suffix, and ultimately to the class priors. A rare n-gram is thus no
evidence for the positive class unless its suffix is discriminative.

Each n-gram is packed into an integer with its last symbol in the lowest bits.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from math import log
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tenura.llm.texts import (
    lengths_to_offsets,
    to_bytes_and_offsets,
    segment_sums,
    sorted_distinct,
    word_hashes,
)
from tenura.llm.training import sigmoid

DISCOUNT = 0.75
# The positive class's share of an n-gram typical of that class, and the prior odds that an n-gram is typical.
TYPICAL_SHARE = 0.9
TYPICAL_ODDS = 1e-3

_SPAN = 8
_WORD_BITS = 40
_SPACE = ord(" ")
# Keep lowercase letters and non-ASCII bytes, map digits to "0" and everything else to a space.
_PLAIN_BYTE = np.arange(256, dtype=np.uint8)
_PLAIN_BYTE[np.setdiff1d(np.arange(0x80), list(string.ascii_lowercase.encode()))] = (
    _SPACE
)
_PLAIN_BYTE[list(string.digits.encode())] = ord("0")


class Alphabet(NamedTuple):
    """A model's input encoding: symbols of width ``bits``, in n-grams of up to ``order`` symbols.

    ``spans`` encodes each position of the normalized texts as 64 bits ending in its symbol, and returns the spans
    with per-text offsets. ``doubt`` is a pseudocount added to every n-gram and split by the class priors, for
    alphabets too large for backoff to have an effect.
    """

    bits: int
    order: int
    spans: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    doubt: float = 0.0

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened n-grams and per-text offsets, after lowercasing and stripping punctuation.

        Spans are deduplicated within each text, so that repeating a word adds no evidence.
        """
        spans, offsets = self.spans(*_normalize_texts(texts))
        ngram_offsets = [0]
        for start, end in pairwise(offsets.tolist()):
            text_ngrams = self.suffix(sorted_distinct(spans[start:end]), self.order)
            spans[ngram_offsets[-1] : ngram_offsets[-1] + len(text_ngrams)] = (
                text_ngrams
            )
            ngram_offsets.append(ngram_offsets[-1] + len(text_ngrams))
        return spans[: ngram_offsets[-1]], np.array(ngram_offsets)

    def suffix(self, ngrams: np.ndarray, length: int) -> np.ndarray:
        """Return the last ``length`` symbols of each n-gram."""
        return ngrams & ((1 << self.bits * length) - 1)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words, each followed by one space, and return the bytes and per-text offsets."""
    lowercased = pc.utf8_lower(texts.fill_null("")).cast(pa.string())
    content, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(lowercased, "", " ")
    )
    content = _PLAIN_BYTE[content]
    keep_mask = (content != _SPACE) | (np.roll(content, 1) != _SPACE)
    return content[keep_mask], lengths_to_offsets(segment_sums(keep_mask, offsets))


def _byte_spans(
    content: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte with the seven preceding bytes, left-padding each text with spaces."""
    spans = np.empty(len(content), np.int64)
    for start, end in pairwise(offsets.tolist()):
        padded = b" " * (_SPAN - 1) + content[start:end].tobytes() + b" "
        spans[start:end] = np.ndarray(end - start, ">i8", padded, strides=1)
    return spans, offsets


def _word_spans(
    content: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word's hash with the low bits of the previous word's hash."""
    bounds = np.append(0, np.flatnonzero(content == _SPACE) + 1)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(content)],
    )
    hashes = (word_hashes(words) >> (64 - _WORD_BITS)).view(np.int64)
    offsets = np.searchsorted(bounds, offsets)
    prev_hashes = np.append(0, hashes)
    prev_hashes[offsets] = 0
    return prev_hashes[:-1] << _WORD_BITS | hashes, offsets


BYTES = Alphabet(8, 6, _byte_spans)
WORDS = Alphabet(_WORD_BITS, 1, _word_spans, doubt=0.1)


class _LogProbTable(NamedTuple):
    """A sorted lookup table with a pair of log values per key. Uses a third of the memory of a hash table."""

    keys: np.ndarray
    logs: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Self:
        order = np.argsort(keys)
        return cls(keys[order], np.log(values[order]))

    def find(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found, and their log values. Fastest when ``query_keys`` is sorted."""
        indices = np.searchsorted(self.keys, query_keys)
        found = self.keys.take(indices, mode="clip") == query_keys
        return found, self.logs[indices[found]]


class _NgramLevel(NamedTuple):
    """The n-gram probabilities and context backoff weights for one n-gram order."""

    grams: _LogProbTable
    contexts: _LogProbTable


@dataclass(frozen=True)
class ClassModels:
    """Both class models in backoff form, lowest order first. Values are (negative, positive) pairs."""

    alphabet: Alphabet
    levels: list[_NgramLevel]

    @classmethod
    def fit(
        cls, alphabet: Alphabet, ngrams: np.ndarray, class_counts: np.ndarray
    ) -> Self:
        """Fit both models from distinct n-grams and per-class counts. Both are uniform if either class is missing."""
        models = cls(alphabet, [])
        totals = class_counts.sum(axis=0, dtype=np.float64)
        seen = class_counts.any(axis=1)
        if totals.all():
            counts = class_counts[seen].astype(np.float32)
            priors = (totals / totals.sum()).astype(np.float32)
            models._estimate(
                ngrams[seen], counts.sum(axis=1), counts, alphabet.order, priors
            )
        return models

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return both models' natural log probability of each n-gram's last symbol given its context."""
        log_probs = np.zeros((len(ngrams), 2), np.float32)
        pending = np.argsort(ngrams)
        bits = self.alphabet.bits
        for length, level in reversed(list(enumerate(self.levels, 1))):
            suffixes = self.alphabet.suffix(ngrams[pending], length)
            found, level_log_probs = level.grams.find(suffixes)
            log_probs[pending[found]] += level_log_probs
            pending, (has_context, backoffs) = pending[~found], level.contexts.find(
                suffixes[~found] >> bits
            )
            log_probs[pending[has_context]] += backoffs
        log_probs[pending] -= bits * np.log(2)
        return log_probs

    def log_ratios(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihood ratio (positive over negative) and its n-gram count."""
        ngrams, offsets = self.alphabet.ngrams(texts)
        codes, unique_ngrams = pd.factorize(ngrams, size_hint=1 << 16)
        neg_log_probs, pos_log_probs = self.log_probabilities(unique_ngrams).T
        return segment_sums((pos_log_probs - neg_log_probs)[codes], offsets), np.diff(
            offsets
        )

    def _estimate(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        class_counts: np.ndarray,
        length: int,
        priors: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Recursively append the levels up to ``length``, and return the n-grams' per-class probabilities and shares."""
        if not length:
            return np.full((1, 2), 0.5**self.alphabet.bits, np.float32), priors[None]
        suffix_ids, suffixes = pd.factorize(
            self.alphabet.suffix(ngrams, length - 1), size_hint=1
        )
        continuations = np.bincount(suffix_ids)
        suffix_probs, suffix_shares = self._estimate(
            suffixes,
            continuations,
            _sum_pairs_by_group(suffix_ids, class_counts),
            length - 1,
            priors,
        )
        shares = self._shares(class_counts, suffix_shares[suffix_ids], priors)
        probs = shares / priors * (counts[:, None].astype(np.float32) - DISCOUNT)
        context_ids, contexts = pd.factorize(ngrams >> self.alphabet.bits, size_hint=1)
        backoff_mass = DISCOUNT * np.bincount(context_ids).astype(np.float32)[:, None]
        totals = _sum_pairs_by_group(context_ids, probs) + backoff_mass
        probs += backoff_mass[context_ids] * suffix_probs[suffix_ids]
        probs /= totals[context_ids]
        self.levels.append(
            _NgramLevel(
                _LogProbTable.of(ngrams, probs),
                _LogProbTable.of(contexts, backoff_mass / totals),
            )
        )
        return probs, shares

    def _shares(
        self, class_counts: np.ndarray, suffix_shares: np.ndarray, priors: np.ndarray
    ) -> np.ndarray:
        """Interpolate observed and suffix class shares by the posterior probability that each n-gram is typical."""
        typical_share = max(TYPICAL_SHARE, (1 + priors[1]) / 2)
        log_likelihood_ratio = class_counts @ np.log(
            [1 - typical_share, typical_share] / priors, dtype=np.float32
        )
        posterior = sigmoid(log_likelihood_ratio + log(TYPICAL_ODDS))[:, None]
        smoothed_counts = class_counts + self.alphabet.doubt * priors
        return (
            posterior * smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
            + (1 - posterior) * suffix_shares
        )


def _sum_pairs_by_group(group_ids: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column).astype(np.float32) for column in pairs.T]
    )
