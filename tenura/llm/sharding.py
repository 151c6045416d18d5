"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Every shard draws a number from the hash of itself and the record's key, and the best draw gets the record. A draw
depends on no other shard, so adding, removing or reweighting one moves only records that it gains or loses.
Everything here is built-in expressions.
"""

from collections.abc import Mapping
from math import isfinite, isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenura.functions.rows import broadcast_if_small
from tenura.sources.scratch import materialize

Shards = int | Mapping[int, float]

# More rows than chance adds to a run of distinct keys.
_RUN_MARGIN = 50


def rendezvous_shard(key: Column | str, shards: Shards) -> Column:
    """The shard of a key. ``shards`` is a count of equal shards from 0, or the weight of each shard by its number.

    A shard's expected share of the keys is its share of the weight. A null key is a key like any other.
    """
    weights = _resolve_shard_weights(shards)
    hashed = F.xxhash64(key)
    candidates = F.arrays_zip(
        F.lit(list(weights)).alias("shard"),
        F.lit(list(weights.values())).alias("weight"),
    )

    def draw(candidate: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(hashed, candidate["shard"]), 12) + 0.5
        ) / float(1 << 52)
        return F.struct(
            (F.log(uniform) / candidate["weight"]).alias("draw"),
            candidate["shard"].alias("shard"),
        )

    return F.array_max(F.transform(candidates, draw))["shard"]


def assign_shards(records: DataFrame, key: str, shards: Shards) -> DataFrame:
    """Add each record's ``shard``, and its ``slot`` there, gapless from 0 in an order that the keys' hashes decide.

    Columns of those two names are replaced and all others kept. Records with equal keys, null ones too, share a
    shard and get slots of their own. An empty table gives no rows.

    No task numbers a whole shard. A shard is cut into about as many runs as each has rows; slots are counted within
    a run, and the runs' sizes, which are combined before their shuffle, give each run its first slot.
    """
    kept = records.drop("shard", "slot")
    placed = materialize(
        records.select(
            F.struct(*(records[f"`{name}`"] for name in kept.columns)).alias("record"),
            rendezvous_shard(key, shards).alias("shard"),
            F.xxhash64(key).alias("position"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    count = len(_resolve_shard_weights(shards))
    runs = isqrt(placed.count() // count) + 1
    placed = _assign_runs(placed, runs, count * runs)
    earlier = (
        Window.partitionBy("shard")
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = placed.groupBy("shard", "run").count()
    starts = sizes.select(
        "shard",
        "run",
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first_slot"),
    )
    place = F.row_number().over(
        Window.partitionBy("shard", "run").orderBy("position", "row")
    )
    slotted = placed.withColumn("place", place).join(
        broadcast_if_small(starts, count * runs), ["shard", "run"]
    )
    return slotted.selectExpr("record.*", "shard", "first_slot + place - 1 AS slot")


def shard_moves(
    records: DataFrame, key: str, before: Shards, after: Shards
) -> DataFrame:
    """The records that a change of shards moves, with ``from_shard`` and ``to_shard``. Nothing is shuffled."""
    moves = {
        "from_shard": rendezvous_shard(key, before),
        "to_shard": rendezvous_shard(key, after),
    }
    return records.withColumns(moves).where("from_shard <> to_shard")


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write assigned records to a new folder as ``shard=<n>/``, in files that each hold a range of slots in order."""
    ranges = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ranges.write.partitionBy("shard").parquet(folder)


def _assign_runs(placed: DataFrame, runs: int, all_runs: int) -> DataFrame:
    """Add each record's ``run``. One that a repeated key swells is dealt out over all the runs of its shard."""
    by_key = placed.withColumn("run", F.pmod("position", F.lit(runs)))
    usual = F.sum("count").over(Window.partitionBy("shard")) / runs
    sizes = by_key.groupBy("shard", "run").count()
    swollen = sizes.select(
        "shard", "run", (F.col("count") > 2 * usual + _RUN_MARGIN).alias("swollen")
    )
    marked = by_key.join(broadcast_if_small(swollen, all_runs), ["shard", "run"])
    return marked.withColumn(
        "run", F.expr(f"if(swollen, pmod(xxhash64(row), {runs}), run)")
    )


def _resolve_shard_weights(shards: Shards) -> dict[int, float]:
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not any(weights.values()) or not all(
        isfinite(weight) and weight >= 0 for weight in weights.values()
    ):
        raise ValueError(
            "shards need finite weights of zero or more, and at least one above zero"
        )
    return {shard: float(weight) for shard, weight in weights.items() if weight}
