"""Shared vector search utilities: input cleaning, corpus and query partitioning, and top-k ranking."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenura.llm.runtime import prepare_workers, repartition_by_keys
from tenura.llm.texts import segment_positions
from tenura.sources.scratch import prepare_lookup_table

ROWS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 4_096

# Takes a corpus shard and a query block, and yields the ids and scores of each query's top matches in query order.
ShardSearch = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]


def finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` as a ``vector`` of doubles, dropping rows with null or non-finite values."""
    vectors_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    return vectors_df.where(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('Infinity'))"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padding shorter ones to ``dim``."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[segment_positions(pc.list_value_length(vectors).to_numpy())] = values
    return matrix


def select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ids and scores, ordered by descending score and then ascending id."""
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_shards(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    search_func: ShardSearch,
    score_type: str,
    queries_per_block: int,
) -> DataFrame:
    """Run each query against the corpus rows in its ``shard`` and return the matches as ``query_id, vec_id, score``.

    A task holds one shard and one query block, so its memory use does not grow with corpus size or query skew.
    """
    prepare_workers(corpus_df.sparkSession)
    block_counts_df = prepare_lookup_table(
        queries_df.groupBy("shard").agg(
            F.expr(f"ceil(count(*) / {queries_per_block}) AS blocks")
        )
    )
    corpus_df = corpus_df.join(block_counts_df, "shard").withColumn(
        "block", F.explode(F.expr("sequence(0, blocks - 1)"))
    )
    queries_df = queries_df.join(block_counts_df, "shard").withColumn(
        "block", F.expr("pmod(xxhash64('block', vec_id), blocks)")
    )

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        matches = list(search_func(shard, block)) if len(shard) and len(block) else []
        return pa.table(
            {
                "query_id": np.repeat(
                    block["vec_id"].to_numpy()[: len(matches)],
                    [len(ids) for ids, _ in matches],
                ),
                "vec_id": np.concatenate(
                    [np.empty(0, np.int64), *(ids for ids, _ in matches)]
                ),
                "score": np.concatenate(
                    [np.empty(0, score_type), *(scores for _, scores in matches)]
                ),
            }
        )

    keys = ["shard", "block"]
    corpus_df, queries_df = (
        repartition_by_keys(df.toDF(*df.columns), *keys).groupBy(*keys)
        for df in (corpus_df, queries_df)
    )
    return corpus_df.cogroup(queries_df).applyInArrow(
        search_block, f"query_id long, vec_id long, score {score_type}"
    )


def rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches with their ``rank``. Spark applies the limit per task before shuffling."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches_df.select(
        "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
    ).where(f"rank <= {k}")
