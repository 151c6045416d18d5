"""Helpers for duplicate rows, null-safe joins and small local DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Maximum number of copies of a row assigned to a task as one chunk.
COPIES_PER_PIECE = 10_000
# Broadcast row limit for tables with a few fixed-width columns: about 100 MB as a hash table.
MAX_BROADCAST_ROWS = 1_000_000

_KEY_BUCKETS = 4096


def count_copies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per distinct combination of ``columns``, as ``copies``. Nulls are treated as equal."""
    return rows.groupBy(*columns).agg(F.expr("count(*) AS copies"))


def expand_copies(counts: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repeat each row ``copies`` times, splitting large counts into chunks across tasks to avoid skew."""
    return (
        counts.selectExpr(
            "*", f"explode(sequence(1, copies, {COPIES_PER_PIECE})) AS piece"
        )
        .repartition(*partition_cols, "piece")
        .selectExpr(
            "*",
            f"explode(sequence(piece, least(piece + {COPIES_PER_PIECE - 1}, copies))) AS copy",
        )
        .drop("copies", "piece", "copy")
    )


def expand_copies_without_shuffle(counts: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times without a shuffle. Suitable when no row has a very large count."""
    return counts.selectExpr("*", "explode(sequence(1, copies)) AS copy").drop(
        "copies", "copy"
    )


def has_oversized_group(counts: DataFrame) -> bool:
    """Return whether any row has too many ``copies`` for a single task."""
    return not counts.where(F.col("copies") > COPIES_PER_PIECE).isEmpty()


def may_have_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching all rows whose key is too frequent for a single task, with few false positives.

    Rows are counted in a fixed number of hash buckets, so memory and shuffle size don't grow with key cardinality.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    threshold = max(COPIES_PER_PIECE, 2 * sum(bucket_sizes.values()) / _KEY_BUCKETS)
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from the left side."""
    right_aliases = {key: f"right_{key}" for key in keys}
    join_conditions = [
        F.expr(f"{key} <=> {right_key}") for key, right_key in right_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast or sort-merge hint to the smaller side of a join, based on its row count.

    Spark estimates from file sizes, and ids compress so well that it would broadcast tens of millions of rows.
    """
    return df.hint("broadcast" if rows <= MAX_BROADCAST_ROWS else "merge")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Using Arrow makes it a local relation whose size the planner knows."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[position] for row in rows]
        for position, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
