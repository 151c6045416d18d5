"""Exact top-k inner products by the threshold algorithm (Fagin, Lotem and Naor, 2001).

Each shard sorts its rows once per dimension. A query walks down all lists in step, from the end that its own sign
favours, and scores every row that it meets. No row further down can score more than the product of the query with the
values at the current depth, so the walk stops once the k-th result beats that bound.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.llm import vectors
from tenura.sources.scratch import materialize

# No inner product of vectors up to this squared length overflows 64 bits.
_MAX_SQUARED_LENGTH = float(1 << 62)


class SortedLists:
    """The rows of an integer matrix in ascending and descending order of each column."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        ascending = np.argsort(rows.T, axis=1, kind="stable")
        self._lists = np.stack([ascending, ascending[:, ::-1]])
        self.rows_scored = 0

    def top(
        self, query: np.ndarray, own_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best rows with another id than ``own_id``."""
        count = len(self.ids)
        columns = np.arange(len(query))
        ends = (query > 0).astype(np.intp)
        unseen = self.ids != own_id
        ids, scores = self.ids[:0], np.empty(0, np.int64)
        depth = 0
        while unseen.any():
            # The step doubles, so the walk goes at most twice as deep as it has to.
            reached = depth
            depth = min(max(2 * depth, k), count)
            met = np.zeros(count, bool)
            met[self._lists[ends, columns, reached:depth]] = True
            fresh = np.flatnonzero(met & unseen)
            unseen[fresh] = False
            self.rows_scored += len(fresh)
            products = np.einsum("ij,j->i", self.rows.take(fresh, axis=0), query)
            ids, scores = vectors.best_rows(
                np.append(ids, self.ids[fresh]), np.append(scores, products), k
            )
            bound = sum(
                (
                    self.rows[self._lists[ends, columns, depth - 1], columns] * query
                ).tolist()
            )
            # A row that only equals the k-th score could still win by its id, so the bound has to be beaten.
            if len(scores) == k and int(scores[-1]) > bound:
                break
        return ids, scores


def top_inner_products(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    rows_per_shard: int = vectors.ROWS_PER_SHARD,
    queries_per_block: int = vectors.QUERIES_PER_BLOCK,
) -> DataFrame:
    """Each query's ``k`` highest inner products with the corpus, as ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Components count as
    ``floor(scale * x)``, so scores are exact integers. Ties go to the smaller id, and a query never finds its own id.
    Rows with a null id, a null vector or a null or non-finite component take no part. Shorter vectors are filled up
    with zeros. A repeated corpus row is found as often as it occurs, a repeated query is answered once, and an empty
    table gives no rows. A vector so long that a score could leave 64 bits is an error.
    """
    if k < 1:
        raise ValueError("k has to be positive")
    rows = materialize(
        _quantised(corpus, scale).withColumn("row", F.monotonically_increasing_id())
    )
    count, width = rows.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first()
    shards = max(1, ceil(count / rows_per_shard))
    rows = rows.selectExpr(
        "vec_id", "vector", f"int(pmod(xxhash64(row), {shards})) AS shard"
    )
    asked = (
        _quantised(queries, scale)
        .groupBy("vec_id")
        .agg(F.slice(F.min("vector"), 1, width).alias("vector"))
    )
    asked = materialize(asked).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )

    def search(
        shard: pa.Table, block: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lists = SortedLists(
            shard["vec_id"].to_numpy(), vectors.matrix(shard["vector"], width)
        )
        for own_id, query in zip(
            block["vec_id"].to_pylist(), vectors.matrix(block["vector"], width)
        ):
            yield lists.top(query, own_id, k)

    return vectors.ranked(
        vectors.search_shards(rows, asked, search, "long", queries_per_block), k
    )


def _quantised(rows: DataFrame, scale: int) -> DataFrame:
    fits = (
        F.expr(f"aggregate(vector, 0D, (total, x) -> total + pow({scale} * x, 2))")
        <= _MAX_SQUARED_LENGTH
    )
    refusal = F.raise_error(
        F.format_string(
            "vector %d is too long for 64-bit scores; lower the scale", "vec_id"
        )
    )
    integers = F.when(
        fits, F.expr(f"transform(vector, x -> floor({scale} * x))")
    ).otherwise(refusal)
    return vectors.finite_vectors(rows).withColumn("vector", integers)
