"""Subword ids from a published byte-level BPE vocabulary, with each distinct word of a batch encoded only once."""

import json
import os
import re
import unicodedata
from functools import cache, cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tenura.llm.texts import lengths_to_offsets, to_bytes_and_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 256
# Merging by rank takes quadratic time in the length of a word.
_MAX_RANKED_CHARACTERS = 8192
_PRE_TOKENIZER_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
# The pieces within which byte-level BPE merges, and the bytes that it spells as the characters from U+0100 on.
_PRE_TOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_INVISIBLE_BYTES = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], 0x100))
# The first bytes of all white space characters in UTF-8.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class SubwordTokenizer:
    """Encodes texts exactly as the ``tokenizers`` file at ``path`` does without added special tokens.

    The file is read where this object is made and travels with it, so executors need no copy. It defaults to
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names. A byte that is not UTF-8 reads as ``?``.

    In byte-level BPE a token always starts at a space that is followed by a visible character. Texts are cut there
    and each distinct word is encoded once. ``tiktoken`` applies the same merges five times as fast, so it takes the
    words on which the two libraries are sure to agree.
    """

    def __init__(self, path: str | None = None):
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        settings = json.loads(self._definition)
        if (
            settings["normalizer"]
            or not _PRE_TOKENIZER_CONFIG.items()
            <= (settings["pre_tokenizer"] or {}).items()
        ):
            raise ValueError(
                "the vocabulary has to be byte-level BPE without a normaliser or a prefix space"
            )
        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        self._ids_are_ranks = _has_id_ordered_merges(
            settings["model"], set(self._added)
        )
        ids = settings["model"]["vocab"] | self._added
        self.size = len(ids)
        self.spellings = sorted(ids, key=ids.get)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets between the texts."""
        content, text_offsets = to_bytes_and_offsets(texts)
        is_cut = np.zeros(len(content) + 1, bool)
        spaces = np.flatnonzero(content[:-1] == ord(" "))
        is_cut[spaces] = ~_MAY_BE_SPACE.take(content[1:].take(spaces))
        is_cut[text_offsets] = True
        cuts = np.flatnonzero(is_cut)
        words = _binary_array(content, cuts).dictionary_encode()
        ids, word_offsets = unpack_token_ids(
            self.packed_ids(words.dictionary).take(words.indices)
        )
        return ids, word_offsets[np.searchsorted(cuts, text_offsets)]

    def packed_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each word, encoded alone, as one binary value.

        Words that are sure to start a token share a call with those before them, and are told apart by their bytes.
        """
        content, offsets = to_bytes_and_offsets(words)
        padded = np.pad(content, (0, 2))
        starts = offsets[:-1]
        shares_call = (
            (np.diff(offsets) > 1)
            & (padded[starts] == ord(" "))
            & ~_MAY_BE_SPACE[padded[starts + 1]]
        )
        shares_call[::_WORDS_PER_CALL] = False
        calls = pairwise([*starts[~shares_call].tolist(), len(content)])
        ids = np.concatenate(
            [
                np.empty(0, TOKEN_ID_DTYPE),
                *(self._tokenize(content[start:end].tobytes()) for start, end in calls),
            ]
        )
        return _binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes.take(ids)), offsets)
            * TOKEN_ID_DTYPE.itemsize,
        )

    def _tokenize(self, words: bytes) -> np.ndarray:
        line = words.decode(errors="surrogateescape").encode(errors="replace").decode()
        is_plain = len(line) <= _MAX_RANKED_CHARACTERS and not any(
            token in line for token in self._added
        )
        if (
            self._ids_are_ranks
            and is_plain
            and _stable_unicode_pattern().fullmatch(line)
        ):
            return self._ranks.encode_to_numpy(line)
        return np.array(
            self._tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ranks(self) -> tiktoken.Encoding:
        merged = (
            (spelling, rank)
            for rank, spelling in enumerate(self.spellings)
            if spelling not in self._added
        )
        ranks = {
            spelling.translate(_INVISIBLE_BYTES).encode("latin-1"): rank
            for spelling, rank in merged
        }
        return tiktoken.Encoding(
            "subwords",
            pat_str=_PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """A byte-level vocabulary spells each byte as one character."""
        return np.array([len(spelling) for spelling in self.spellings])


def unpack_token_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Packed ids end to end, and the offsets between the words that they belong to."""
    content, offsets = to_bytes_and_offsets(packed)
    return content.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize


def _binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _has_id_ordered_merges(model: dict, added: set[str]) -> bool:
    """Whether every token but the bytes and the added ones comes from one merge, and ids rise with the merges."""
    made = [
        model["vocab"].get("".join(merge).replace(" ", ""), -1)
        for merge in model.get("merges", ())
    ]
    return len(made) + 256 == len(model["vocab"].keys() - added) and bool(
        (np.diff(made) > 0).all()
    )


@cache
def _stable_unicode_pattern() -> re.Pattern:
    """Runs of characters whose category is still that of Unicode 3.2, so that every library splits them alike."""
    basic = map(chr, range(0x10000))
    settled = (
        one
        for one in basic
        if unicodedata.ucd_3_2_0.category(one) == unicodedata.category(one) != "Cn"
    )
    return re.compile(f"[{re.escape(''.join(settled))}]*+")
