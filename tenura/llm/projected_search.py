"""Approximate nearest neighbours from a few stable projections in a kd-tree (Sun et al., 2014).

Unit vectors are projected on a few Gaussian directions. The squared distance of two projections, divided by that of
the vectors, then follows a chi-square law. A query takes rows from the kd-tree in order of projected distance and
verifies them on the full vectors. It stops once that law makes it unlikely that a row still further out is nearer
than its k-th find, so every true neighbour is found with at least the chosen confidence, whatever the data.

The top of the tree is fitted on a sample and deals the rows out to cells; each task builds the rest for its own
shard. A query first searches its own cell, and then only those cells that the test has not yet ruled out.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, exp, lgamma, log
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenura.llm import vectors
from tenura.llm.kd_tree import KdTree, box_distances
from tenura.llm.runtime import prepare_workers, share
from tenura.llm.texts import offsets_of, places_in_segments
from tenura.sources.scratch import materialize

PROJECTIONS = 16
CONFIDENCE = 0.95
# The top of the tree is fitted on at most this many rows, which also bounds the number of cells.
SAMPLE_ROWS = 65_536

_SAMPLE_ROWS_PER_CELL = 16
_LEAF_ROWS = 64
_FIRST_STEP = 256
_LARGEST_STEP = 2048
# Added to squared distances, so that rounding never rules out a tie.
_SLACK = 1e-12


class ShardTree:
    """The lower part of the kd-tree, over the rows of one shard."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, points: np.ndarray):
        leaves = KdTree.fit(points, len(points) / _LEAF_ROWS).leaves_of(points)
        order = np.argsort(leaves, kind="stable")
        self.ids = ids[order]
        self.rows = _rescaled(rows[order])
        self.points = points[order]
        self._lengths = np.linalg.norm(self.rows, axis=1)
        _, self._starts, self._sizes = np.unique(
            leaves[order], return_index=True, return_counts=True
        )
        self._boxes = np.minimum.reduceat(
            self.points, self._starts
        ), np.maximum.reduceat(self.points, self._starts)
        self.rows_verified = 0

    def nearest(
        self,
        query: np.ndarray,
        point: np.ndarray,
        own_id: int,
        k: int,
        floor: float,
        quantile: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids and cosines of the ``k`` nearest rows found. ``floor`` is a cosine that ``k`` other rows reach."""
        query = _rescaled(query[None])[0]
        bounds = box_distances(point, *self._boxes)
        unopened = np.argsort(bounds)
        waiting = np.empty(0, np.intp)
        distances = np.empty(0)
        ids, cosines = self.ids[:0], np.empty(0)
        step = _FIRST_STEP
        while True:
            # The stopping test: leaves and rows beyond the reach need no look.
            limit = reach(
                max(floor, cosines[-1]) if len(cosines) == k else floor, quantile
            )
            unopened = unopened[bounds[unopened] <= limit]
            waiting = waiting[distances <= limit]
            distances = distances[distances <= limit]
            if not len(unopened) and not len(waiting):
                return ids[cosines >= floor], cosines[cosines >= floor]
            # The next rows in order are known once every leaf that could hold a nearer one is open.
            horizon = (
                np.partition(distances, step)[step] if len(distances) > step else limit
            )
            due = np.searchsorted(bounds[unopened], horizon, "right")
            if due:
                due = due if len(distances) > step else min(due, 4 * step // _LEAF_ROWS)
                rows = self._rows_of(unopened[:due])
                gaps = self.points.take(rows, axis=0) - point
                waiting = np.append(waiting, rows)
                distances = np.append(distances, np.einsum("ij,ij->i", gaps, gaps))
                unopened = unopened[due:]
                continue
            rows = waiting[distances <= horizon]
            rows = rows[self.ids[rows] != own_id]
            found = np.einsum("ij,j->i", self.rows.take(rows, axis=0), query)
            found /= self._lengths[rows] * np.linalg.norm(query)
            ids, cosines = vectors.best_rows(
                np.append(ids, self.ids[rows]), np.append(cosines, found), k
            )
            waiting = waiting[distances > horizon]
            distances = distances[distances > horizon]
            self.rows_verified += len(rows)
            step = min(4 * step, _LARGEST_STEP)

    def _rows_of(self, leaves: np.ndarray) -> np.ndarray:
        leaf, place = places_in_segments(self._sizes[leaves])
        return self._starts[leaves][leaf] + place


@dataclass(frozen=True)
class Cells:
    """The top of the kd-tree, with each cell's bounding box. Cell ``c`` has the shards from ``first_shards[c]`` on."""

    tree: KdTree
    lows: np.ndarray
    highs: np.ndarray
    first_shards: np.ndarray

    def home_shard(self, point: np.ndarray, query_id: int) -> int:
        """One shard of the nearest cell that has rows."""
        cell = box_distances(point, self.lows, self.highs).argmin()
        return self.first_shards[cell] + query_id % (
            self.first_shards[cell + 1] - self.first_shards[cell]
        )

    def shards_within(self, point: np.ndarray, limit: float) -> np.ndarray:
        """All shards of the cells that come within a squared distance of the point."""
        is_near = box_distances(point, self.lows, self.highs) <= limit
        return np.flatnonzero(np.repeat(is_near, np.diff(self.first_shards)))


@dataclass(frozen=True)
class ProjectedIndex:
    """Every usable row of a corpus with its projection and shard, stored once for any number of searches."""

    rows: DataFrame
    directions: np.ndarray
    cells: Cells

    @classmethod
    def build(
        cls,
        corpus: DataFrame,
        projections: int = PROJECTIONS,
        sample_rows: int = SAMPLE_ROWS,
        rows_per_shard: int = vectors.ROWS_PER_SHARD,
        seed: int = 0,
    ) -> Self:
        """Index all rows. A cell that no cut can divide, such as a mass of copies, is dealt out over several shards."""
        prepare_workers(corpus.sparkSession)
        usable = _nonzero_vectors(corpus)
        count, width = usable.selectExpr(
            "count(*)", "greatest(max(size(vector)), 1)"
        ).first()
        directions = np.random.default_rng(seed).standard_normal((width, projections))
        leaves = min(count / rows_per_shard, sample_rows / _SAMPLE_ROWS_PER_CELL)
        wanted = min(sample_rows, _SAMPLE_ROWS_PER_CELL**2 * ceil(leaves))
        chosen = usable.where(
            F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(max(count, 1))) < wanted
        )
        sample = (
            chosen.select(_projection(directions).alias("point"))
            .limit(sample_rows)
            .toArrow()
        )
        tree = KdTree.fit(vectors.matrix(sample["point"], projections), leaves)

        def cell_of(points: pa.Array) -> pa.Array:
            return pa.array(tree.leaves_of(vectors.matrix(points, projections)))

        placed = usable.withColumn("point", _projection(directions))
        placed = placed.withColumn("cell", F.arrow_udf(cell_of, "long")("point"))
        placed = materialize(placed.withColumn("row", F.monotonically_increasing_id()))
        cells = _measure_cells(placed, tree, projections, rows_per_shard)
        first = F.lit(cells.first_shards)
        start = first[F.col("cell")]
        end = first[F.col("cell") + 1]
        shard = start + F.pmod(F.xxhash64("row"), end - start)
        return cls(
            placed.select("vec_id", "vector", "point", shard.alias("shard")),
            directions,
            cells,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        confidence: float = CONFIDENCE,
        queries_per_block: int = vectors.QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Each query's ``k`` nearest rows found; see ``nearest_neighbours``."""
        if k < 1 or not 0 < confidence < 1:
            raise ValueError(
                "k has to be positive, and the confidence between zero and one"
            )
        width, projections = self.directions.shape
        quantile = chi_square_quantile(confidence, projections)
        cells = share(queries.sparkSession, self.cells)

        def home(points: pa.Array, ids: pa.Array) -> pa.Array:
            shards = map(
                cells.value.home_shard,
                vectors.matrix(points, projections),
                ids.to_numpy(),
            )
            return pa.array(shards, pa.int64())

        def others(points: pa.Array, floors: pa.Array) -> pa.Array:
            limits = reach(floors.to_numpy(), quantile)
            shards = map(
                cells.value.shards_within, vectors.matrix(points, projections), limits
            )
            return pa.array(shards, pa.list_(pa.int64()))

        def search_shard(
            shard: pa.Table, block: pa.Table
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            widest = max(width, *map(len, block["vector"]))
            tree = ShardTree(*_as_arrays(shard, widest, projections))
            own_ids, asked, targets = _as_arrays(block, widest, projections)
            for query, point, own_id, floor in zip(
                asked, targets, own_ids, block["floor"].to_numpy()
            ):
                yield tree.nearest(query, point, own_id, k, floor, quantile)

        def search(routed: DataFrame) -> DataFrame:
            return vectors.search_shards(
                self.rows, routed, search_shard, "double", queries_per_block
            )

        asked = _nonzero_vectors(queries).where(
            F.lit(bool(self.cells.first_shards[-1]))
        )
        asked = asked.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        asked = asked.withColumn("point", _projection(self.directions))
        asked = materialize(
            asked.withColumn("shard", F.arrow_udf(home, "long")("point", "vec_id"))
        )
        nearby = materialize(search(asked.withColumn("floor", F.lit(-2.0))))
        kth_score = F.when(F.count("*") == k, F.min("score"))
        floors = nearby.groupBy(F.col("query_id").alias("vec_id")).agg(
            kth_score.alias("floor")
        )
        bounded = asked.join(floors, "vec_id", "left").fillna(-2.0, ["floor"])
        bounded = materialize(
            bounded.withColumn(
                "shards", F.arrow_udf(others, "array<long>")("point", "floor")
            )
        )
        elsewhere = F.explode(F.array_remove("shards", F.col("shard")))
        further = search(bounded.withColumn("shard", elsewhere).drop("shards"))
        return vectors.ranked(nearby.unionByName(further), k)


def nearest_neighbours(
    corpus: DataFrame, queries: DataFrame, k: int = 5, confidence: float = CONFIDENCE
) -> DataFrame:
    """Each query's ``k`` nearest rows found by cosine, as ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact cosines in double
    precision, ties go to the smaller id, and a query never finds its own id. Rows with a null id, a null or zero
    vector or a null or non-finite component take no part. Shorter vectors are filled up with zeros. A repeated corpus
    row is found as often as it occurs, a repeated query is answered once, and an empty table gives no rows.
    """
    return ProjectedIndex.build(corpus).search(queries, k, confidence)


def reach(cosine: float | np.ndarray, quantile: float) -> float | np.ndarray:
    """The squared projected distance beyond which a row with at least this cosine is unlikely to lie."""
    return quantile * (2 - 2 * cosine + _SLACK)


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The value that a chi-square variable stays below with this probability."""

    def distribution(value: float) -> float:
        shapes = (degrees / 2 + term for term in range(int(value) + 100))
        return sum(
            exp(shape * log(value / 2) - value / 2 - lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 10.0 * degrees + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if distribution(middle) < probability else (low, middle)
        )
    return high


def _nonzero_vectors(rows: DataFrame) -> DataFrame:
    return vectors.finite_vectors(rows).where("exists(vector, x -> x <> 0)")


def _as_arrays(
    rows: pa.Table, width: int, projections: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        rows["vec_id"].to_numpy(),
        vectors.matrix(rows["vector"], width),
        vectors.matrix(rows["point"], projections),
    )


def _rescaled(rows: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which changes no cosine, so that its squares neither overflow nor vanish."""
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _projection(directions: np.ndarray) -> Column:
    def project(column: pa.Array) -> pa.Array:
        rows = _rescaled(
            vectors.matrix(
                column, max(len(directions), np.diff(column.offsets).max(initial=0))
            )
        )
        points = (rows / np.linalg.norm(rows, axis=1, keepdims=True))[
            :, : len(directions)
        ] @ directions
        return pa.FixedSizeListArray.from_arrays(points.ravel(), points.shape[1]).cast(
            pa.list_(pa.float64())
        )

    return F.arrow_udf(project, "array<double>")("vector")


def _measure_cells(
    placed: DataFrame, tree: KdTree, projections: int, rows_per_shard: int
) -> Cells:
    corners = (
        F.array(*(extreme(F.col("point")[axis]) for axis in range(projections)))
        for extreme in (F.min, F.max)
    )
    lows, highs = np.full((2, len(tree.axes), projections), np.inf)
    shards = np.zeros(len(tree.axes), np.int64)
    for cell, rows, low, high in (
        placed.groupBy("cell").agg(F.count("*"), *corners).collect()
    ):
        lows[cell], highs[cell], shards[cell] = low, high, ceil(rows / rows_per_shard)
    return Cells(tree, lows, highs, offsets_of(shards))
