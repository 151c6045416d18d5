"""Score every document with a causal self-attention model trained on the corpus itself.

Each text is split into lowercase words followed by an end-of-text token. The transformer reads the words as subword
ids, and a unigram model provides a baseline score. Word counts, subword counts and gradient steps all cover the full
text of every training document.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil, log
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.llm.attention import Lexicon, TransformerConfig, Transformer
from tenura.llm.runtime import broadcast_model
from tenura.llm.subwords import SubwordTokenizer, unpack_token_ids
from tenura.llm.texts import (
    iter_chunks,
    lengths_to_offsets,
    to_bytes_and_offsets,
    segment_sums,
    split_words,
)
from tenura.llm.training import most_frequent
from tenura.sources.scratch import materialize, scratch_scope

# Counts and ids for this many words are broadcast with the model. Only rarer words are joined, which avoids hot keys.
FREQUENT_WORDS = 200_000

_FREQUENT_WORD_BYTES = 40
_MAX_BUFFERED_WORDS = 1_000_000
# Arrow rehashes all frequent words on every lookup, so batch this much text per lookup.
_LOOKUP_BATCH_BYTES = 8 << 20
_SHARDS_PER_TASK = 4
_WEIGHTS_PER_ROW = 16
_SCORE_SCHEMA = "doc_id long, n_tokens long, score double, n_known long, log_counts double, rare_words array<string>"


@dataclass(frozen=True)
class TrainingSchedule:
    """The transformer's training hyperparameters.

    Training warm-starts in one process on ``shard_windows`` windows, so that all shards begin from the same
    reasonable weights. Each of the ``epochs`` then covers all windows in shards of that size, which are trained in
    parallel and combined by parameter averaging (McDonald et al., 2010).
    """

    shard_windows: int = 100_000
    epochs: int = 1
    first_rate: float = 0.03
    later_rate: float = 0.01


@dataclass(frozen=True)
class CorpusModel:
    """A trained transformer with the ``word, count`` table of its corpus. ``texts`` is the training document count."""

    transformer: Transformer
    subwords: Broadcast
    word_counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        config: TransformerConfig = TransformerConfig(),
        schedule: TrainingSchedule = TrainingSchedule(),
        vocabulary: str | None = None,
    ) -> Self:
        """Train on ``text``. Nulls are empty texts, duplicate rows each count, and empty input skips training."""
        tokenizer = SubwordTokenizer(vocabulary)
        subwords = broadcast_model(documents.sparkSession, tokenizer)
        texts = documents.selectExpr("string(text) AS text")
        word_counts = materialize(_count_words(texts))
        n_texts = texts.count()
        n_distinct, n_words = word_counts.selectExpr(
            "count(*)", "coalesce(sum(count), 0)"
        ).first()
        lexicon = Lexicon.of(
            _count_subwords(word_counts, subwords, tokenizer.size),
            n_texts,
            tokenizer.spellings,
            config,
        )
        frequent_bc = broadcast_model(
            documents.sparkSession,
            _FrequentWords.of(word_counts, FREQUENT_WORDS, tokenizer),
        )
        with scratch_scope():
            # Token ids are small integers with few repeated runs, which Snappy compresses poorly.
            windows = materialize(
                _build_training_windows(texts, subwords, frequent_bc, config),
                compression="zstd",
            )
            transformer = _train(
                Transformer.untrained(config, lexicon), windows, schedule
            )
        return cls(
            transformer,
            subwords,
            word_counts,
            n_texts,
            n_words + n_texts,
            n_distinct + (n_texts > 0),
        )

    def score(
        self, documents: DataFrame, frequent_words: int = FREQUENT_WORDS
    ) -> DataFrame:
        """Score each ``doc_id, text`` row, returning ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

        ``score`` is the transformer's log10 probability of the full text, including the end-of-text token.
        ``base_score`` is the same under a unigram model with add-0.5 smoothing. ``n_tokens`` counts the words and the
        end-of-text token, and ``n_known`` those seen in training. A null or blank text has only the end-of-text token.
        Duplicate rows and null ids are scored like any other, identical texts get identical scores, other columns
        are ignored, and empty input returns no rows.
        """
        frequent_table = _FrequentWords.of(
            self.word_counts, frequent_words, self.subwords.value
        )
        model_bc = broadcast_model(
            documents.sparkSession, (self.transformer, frequent_table)
        )
        subwords = self.subwords

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            transformer, table = model_bc.value
            for chunk, words in _look_up_words(batches, table, subwords.value):
                yield _score_chunk(chunk, words, transformer)

        texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
        scored = materialize(
            texts.mapInArrow(score_partition, _SCORE_SCHEMA).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        rare_words = scored.select("row", F.explode("rare_words").alias("word"))
        rare_words = rare_words.join(
            self.word_counts.hint("shuffle_hash"), "word"
        ).groupBy("row")
        rare_words = rare_words.agg(
            F.count("*").alias("rare_known"),
            F.expr("sum(log10(2 * count + 1)) AS rare_logs"),
        )
        # Double the numerator and denominator of (c + 0.5) / (N + 0.5 (V + 1)), so unknown words add log(1) = 0 here.
        log_numerator = (
            f"log_counts + coalesce(rare_logs, 0) + log10({2 * self.texts + 1})"
        )
        return scored.join(rare_words, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            f"n_known + coalesce(rare_known, 0) + {int(self.texts > 0)} AS n_known",
            f"{self.tokens}L AS train_tokens",
            f"{log_numerator} - n_tokens * log10({2 * self.tokens + self.distinct_tokens + 1}) AS base_score",
            "score",
        )


class _FrequentWords(NamedTuple):
    """A lookup table of word counts and packed subword ids, so tasks need not join or tokenize these words."""

    words: pa.Array
    counts: np.ndarray
    ids: pa.Array

    @classmethod
    def of(cls, word_counts: DataFrame, limit: int, subwords: SubwordTokenizer) -> Self:
        top_words = most_frequent(
            word_counts.where(F.octet_length("word") <= _FREQUENT_WORD_BYTES), limit
        ).toArrow()
        words = top_words["word"].combine_chunks()
        return cls(words, top_words["count"].to_numpy(), _packed_ids(words, subwords))

    def extended(
        self, words: Sequence[pa.Array], subwords: SubwordTokenizer
    ) -> tuple[Self, np.ndarray]:
        """Return a copy of the table with missing words appended at count zero, and each input word's index in it."""
        # Dictionary encoding follows order of first appearance, so the frequent words keep their indices.
        encoded = pa.concat_arrays(
            [self.words.cast(words[0].type), *words]
        ).dictionary_encode()
        rare_words = encoded.dictionary[len(self.words) :]
        ids = pa.concat_arrays([self.ids, _packed_ids(rare_words, subwords)])
        table = self._replace(
            words=encoded.dictionary,
            counts=np.pad(self.counts, (0, len(rare_words))),
            ids=ids,
        )
        return table, encoded.indices.to_numpy()[len(self.words) :]


class _IndexedWords(NamedTuple):
    """The words of several texts as flattened indices into a lookup table, with per-text offsets."""

    table: _FrequentWords
    places: np.ndarray
    offsets: np.ndarray

    def windows(self, config: TransformerConfig) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows over the texts' subword ids, with per-text offsets."""
        ids, word_offsets = unpack_token_ids(self.table.ids.take(self.places))
        return config.windows(ids, word_offsets[self.offsets])


def _look_up_words(
    batches: Iterator[pa.RecordBatch],
    frequent_table: _FrequentWords,
    subwords: SubwordTokenizer,
) -> Iterator[tuple[pa.RecordBatch, _IndexedWords]]:
    """Yield each chunk with its indexed words. Buffered chunks share a table, so their rare words are encoded once."""
    chunks = iter_chunks(batches)
    for first_chunk in chunks:
        buffer, buffer_bytes = [first_chunk], first_chunk.nbytes
        while (
            buffer_bytes < _LOOKUP_BATCH_BYTES
            and (next_chunk := next(chunks, None)) is not None
        ):
            buffer.append(next_chunk)
            buffer_bytes += next_chunk.nbytes
        words, offsets = zip(*(split_words(chunk["text"]) for chunk in buffer))
        table, indices = frequent_table.extended(words, subwords)
        for chunk, start, chunk_offsets in zip(
            buffer, lengths_to_offsets(list(map(len, words))), offsets
        ):
            yield chunk, _IndexedWords(
                table, indices[start : start + chunk_offsets[-1]], chunk_offsets
            )


def _score_chunk(
    chunk: pa.RecordBatch, words: _IndexedWords, transformer: Transformer
) -> pa.RecordBatch:
    table, indices, offsets = words
    windows, window_offsets = words.windows(transformer.shape)
    log_probs = transformer.log_probabilities(windows)
    is_rare = (table.counts == 0).take(indices)
    n_rare = segment_sums(is_rare, offsets)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": np.diff(offsets) + 1,
            "score": segment_sums(
                log_probs.ravel(), window_offsets * log_probs.shape[1]
            )
            / log(10),
            "n_known": np.diff(offsets) - n_rare,
            "log_counts": segment_sums(
                np.log10(2.0 * table.counts.take(indices) + 1), offsets
            ),
            "rare_words": pa.ListArray.from_arrays(
                lengths_to_offsets(n_rare), table.words.take(indices[is_rare])
            ),
        }
    )


def _packed_ids(words: pa.Array, subwords: SubwordTokenizer) -> pa.Array:
    return subwords.packed_ids(pc.binary_replace_slice(words, 0, 0, " "))


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = (split_words(chunk["text"])[0] for chunk in iter_chunks(batches))
        partial_counts = (
            pa.RecordBatch.from_struct_array(chunk_words.value_counts())
            for chunk_words in words
        )
        # Pre-aggregating several chunks here is cheaper than sending each to the JVM.
        for first_batch in partial_counts:
            buffer = [first_batch]
            while (
                sum(map(len, buffer)) < _MAX_BUFFERED_WORDS
                and (batch := next(partial_counts, None)) is not None
            ):
                buffer.append(batch)
            totals = (
                pa.Table.from_batches(buffer)
                .group_by("values", use_threads=False)
                .aggregate([("counts", "sum")])
            )
            yield from totals.rename_columns(["word", "count"]).to_batches()

    return (
        texts.mapInArrow(count_partition, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _count_subwords(
    word_counts: DataFrame, subwords: Broadcast, size: int
) -> np.ndarray:
    """Count the occurrences of each subword id in the corpus, tokenizing each distinct word once."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size)
        for chunk in iter_chunks(batches):
            ids, offsets = unpack_token_ids(_packed_ids(chunk["text"], subwords.value))
            totals += np.bincount(
                ids, np.repeat(chunk["count"].to_numpy(), np.diff(offsets)), size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    words = word_counts.withColumnRenamed("word", "text")
    id_counts = (
        words.mapInArrow(count_partition, "id long, count double")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    return np.bincount(id_counts[0].to_numpy(), id_counts[1].to_numpy(), size)


def _build_training_windows(
    texts: DataFrame,
    subwords: Broadcast,
    frequent_bc: Broadcast,
    config: TransformerConfig,
) -> DataFrame:
    """Split texts into windows as for scoring, and deduplicate them so duplicate texts are trained on only once."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _look_up_words(batches, frequent_bc.value, subwords.value):
            windows, _ = words.windows(config)
            row_type = pa.binary(windows.shape[1] * windows.itemsize)
            packed = pa.Array.from_buffers(
                row_type, len(windows), [None, pa.py_buffer(windows.ravel())]
            )
            yield pa.record_batch({"window": packed.cast(pa.binary())})

    return texts.mapInArrow(extract_windows, "window binary").distinct()


def _train(
    model: Transformer, windows: DataFrame, schedule: TrainingSchedule
) -> Transformer:
    n_windows = windows.count()
    if not n_windows:
        return model
    n_shards = ceil(n_windows / schedule.shard_windows)
    shard_id = F.pmod(F.xxhash64("window"), F.lit(n_shards)).cast("int")
    model = model.trained(
        _to_shuffled_matrix(_with_shuffle_key(windows.where(shard_id == 0)).toArrow()),
        schedule.first_rate,
    )
    # Assign shards round-robin, so tasks are balanced and each has few enough shards to group without a sort.
    n_partitions = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(min(n_shards, n_partitions), ceil(n_shards / _SHARDS_PER_TASK))
    sharded = windows.repartitionById(n_tasks, shard_id % n_tasks).withColumn(
        "shard", shard_id
    )
    for _ in range(schedule.epochs):
        model = _average_of_shards(model, sharded, schedule.later_rate)
    return model


def _average_of_shards(
    model: Transformer, dealt: DataFrame, learning_rate: float
) -> Transformer:
    """Train on each shard and average the resulting weights.

    Each shard of ``dealt`` must be in a single partition. Several weights are packed per row to reduce the row count.
    """
    model_bc = broadcast_model(dealt.sparkSession, model)
    n_weights = len(model.flat_weights())
    columns = [f"value_{i}" for i in range(_WEIGHTS_PER_ROW)]
    n_rows = ceil(n_weights / _WEIGHTS_PER_ROW)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches_by_shard = defaultdict(list)
        for batch in batches:
            for shard_id in batch["shard"].unique():
                batches_by_shard[shard_id.as_py()].append(
                    batch.filter(pc.equal(batch["shard"], shard_id))
                )
        for shard in map(pa.Table.from_batches, batches_by_shard.values()):
            weights = model_bc.value.trained(
                _to_shuffled_matrix(shard), learning_rate
            ).flat_weights()
            yield pa.record_batch(
                [np.arange(n_rows), *np.resize(weights, (len(columns), n_rows))],
                ["place", *columns],
            )

    shard_weights = _with_shuffle_key(dealt).mapInArrow(
        train_partition,
        ", ".join(["place long", *(f"{name} float" for name in columns)]),
    )
    averages = (
        shard_weights.groupBy("place")
        .avg(*columns)
        .toArrow()
        .sort_by("place")
        .columns[1:]
    )
    return model.with_weights(
        np.concatenate([column.to_numpy() for column in averages])[:n_weights].astype(
            np.float32
        )
    )


def _with_shuffle_key(windows: DataFrame) -> DataFrame:
    """Add the hash used as a shard's sort key. It is incompressible, so it is computed last and never persisted."""
    return windows.withColumn("turn", F.xxhash64("window"))


def _to_shuffled_matrix(shard: pa.Table) -> np.ndarray:
    """Return a shard's windows as a matrix, shuffled deterministically regardless of input order."""
    content, _ = to_bytes_and_offsets(shard["window"].combine_chunks())
    return (
        content.view(np.int32)
        .reshape(len(shard), -1)
        .take(np.argsort(shard["turn"].to_numpy()), axis=0)
    )
