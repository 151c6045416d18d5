"""Skew-resistant window functions for groups of any size.

A regular window sorts each group in a single task. Here, all n rows are sorted globally and split into slices of
sqrt(n) rows. The window runs within each slice, and a second window over the head (first) row of each slice and group
computes the contribution of earlier slices. No window partition holds much more than sqrt(n) rows, regardless of skew.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import isqrt
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenura.sources.scratch import materialize

_latest = partial(F.last, ignorenulls=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by the ``order`` columns, nulls first. The ordering must have no ties."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Sort and slice ``df``. Range partitioning uses sampling, so positions are materialized to keep them stable."""
        sorted_df = materialize(
            df.orderBy(*keys, *order).withColumn(
                "slice", F.monotonically_increasing_id()
            )
        )
        return cls(
            sorted_df.withColumn(
                "slice", F.expr(f"slice div {isqrt(sorted_df.count()) + 1}")
            ),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows, including any columns added so far."""
        return self.sliced.drop("slice")

    def where(self, condition: str) -> Self:
        """Filter the rows. Subsequent operations see only those matching ``condition``."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_previous(self, name: str, value: Column | str) -> Self:
        """Add the previous non-null ``value`` within the group."""
        return self._scan(name, value, _latest, F.coalesce("inside", "outside"), F.asc)

    def with_next(self, name: str, value: Column | str) -> Self:
        """Add the next non-null ``value`` within the group."""
        return self._scan(name, value, _latest, F.coalesce("inside", "outside"), F.desc)

    def with_row_number(self, name: str) -> Self:
        """Add the 1-based row number within the group."""
        return self._scan(
            name,
            F.lit(1),
            F.sum,
            F.expr("1 + coalesce(inside, 0) + coalesce(outside, 0)"),
            F.asc,
        )

    def with_sum_before(self, name: str, value: Column | str) -> Self:
        """Add the sum of ``value`` over the group's preceding rows."""
        return self._scan(
            name,
            value,
            F.sum,
            F.expr("coalesce(inside, 0) + coalesce(outside, 0)"),
            F.asc,
        )

    def _scan(
        self,
        name: str,
        value: Column | str,
        aggregate: Callable[[Column | str], Column],
        combine_expr: Column,
        direction: Callable[[str], Column],
    ) -> Self:
        """Aggregate ``value`` over the preceding rows ``inside`` and ``outside`` the slice, and combine the results."""
        preceding_frame = (Window.unboundedPreceding, -1)
        full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        slice_window = Window.partitionBy(*self.keys, "slice").orderBy(
            *map(direction, self.order)
        )
        # Non-head rows stay partitioned by slice and pass through.
        head_window = Window.partitionBy(
            *self.keys, F.expr("if(is_head, NULL, slice)")
        ).orderBy(direction("slice"))
        scanned = (
            self.sliced.withColumns(
                {
                    "inside": aggregate(value).over(
                        slice_window.rowsBetween(*preceding_frame)
                    ),
                    "whole_slice": aggregate(value).over(
                        slice_window.rowsBetween(*full_frame)
                    ),
                    "is_head": F.row_number().over(slice_window) == 1,
                }
            )
            .withColumn(
                "outside",
                aggregate("whole_slice").over(
                    head_window.rowsBetween(*preceding_frame)
                ),
            )
            .withColumn("outside", F.first("outside").over(slice_window))
        )
        return replace(
            self, sliced=scanned.select(*self.sliced.columns, combine_expr.alias(name))
        )
