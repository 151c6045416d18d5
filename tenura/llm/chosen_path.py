"""Candidate generation for set similarity joins using Chosen Path trees (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples some MinHash signature positions and routes its sets to child nodes keyed by their values at
those positions. It samples ``1 / similarity`` positions on average, so a pair at the threshold is expected to collide
in one child of every node it shares. Its collision probability therefore decays slowly with depth, while that of less
similar pairs decays exponentially. Small nodes are compared exhaustively, and independent trees raise the recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.key_sets import filter_by_batch_keys
from tenura.functions.rows import broadcast_if_small, union_all
from tenura.llm.linking import (
    Link,
    make_signature_matcher,
    find_links_in_groups,
    find_spanning_links,
)
from tenura.llm.shingles import PROBE_BITS, SIGNATURE_DTYPE, NUM_PERMUTATIONS
from tenura.llm.texts import segment_positions, to_bytes_and_offsets, mix64
from tenura.sources.scratch import prepare_lookup_table, materialize

RECALL = 0.999
LEAF_SETS = 512
# Each step descends this many levels before node sizes are recounted, for at most ``STEPS`` steps.
LEVELS_PER_STEP = 3
STEPS = 3

# Splitting a node doesn't help once its mean pairwise similarity reaches this fraction of the threshold.
_DENSE_THRESHOLD = 0.8
_SETS_PER_BATCH = 4096
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class ForestConfig:
    """The ``similarity`` threshold and number of ``trees`` of a Chosen Path forest.

    Two sets in a leaf match if their signatures agree in at least ``min_agreement`` positions.
    """

    similarity: float
    trees: int
    min_agreement: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float = RECALL) -> Self:
        """Return the smallest forest that achieves ``recall`` at maximum depth for pairs exactly at the threshold."""
        if not 0.2 <= similarity <= 1 or not 0 < recall < 1:
            raise ValueError(
                "the similarity has to be from 0.2 to 1, and the recall between 0 and 1"
            )
        agreements = np.arange(NUM_PERMUTATIONS + 1)
        binomial_coeffs = np.array(
            [float(comb(NUM_PERMUTATIONS, k)) for k in agreements]
        )
        agreement_pmf = (
            binomial_coeffs
            * similarity**agreements
            * (1 - similarity) ** (NUM_PERMUTATIONS - agreements)
        )
        min_agreement = int(np.searchsorted(agreement_pmf.cumsum(), (1 - recall) / 50))
        min_branches, extra_branch_prob = divmod(1 / similarity, 1)
        collision_prob = np.ones(NUM_PERMUTATIONS + 1)
        for _ in range(STEPS * LEVELS_PER_STEP):
            split_prob = 1 - collision_prob * agreements / NUM_PERMUTATIONS
            collision_prob = 1 - split_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * split_prob
            )
        miss_prob = np.where(agreements < min_agreement, 1, 1 - collision_prob)
        num_trees = 1
        while agreement_pmf @ miss_prob**num_trees > 1 - recall:
            num_trees += 1
        return cls(similarity, num_trees, min_agreement)

    def candidate_links(
        self, sketches: DataFrame, max_leaf_size: int = LEAF_SETS
    ) -> DataFrame:
        """Return candidate edges ``node, neighbour`` between ``set_id`` values, transitively connecting similar sets.

        Only ids are shuffled to compute node sizes. A node that is oversized and either dense or at maximum depth
        links all its sets to one representative and defers comparison to the verification on full sets.
        """

        def link_leaf(ids: tuple[int, ...], signatures: tuple[bytes, ...]) -> set[Link]:
            return find_spanning_links(
                ids, make_signature_matcher(signatures, self.min_agreement)
            )

        sketches = sketches.select("set_id", "signature", "probe")
        frontier = sketches.withColumn(
            "nodes", F.array(*(F.xxhash64(F.lit(tree)) for tree in range(self.trees)))
        )
        leaves, unverified_links = [], []
        for steps_left in reversed(range(STEPS)):
            members = materialize(
                _drop_singleton_nodes(self._descend(frontier), max_leaf_size)
            )
            if not leaves:
                # Most sets appear only in singleton nodes, so filter them out to avoid shuffling their signatures.
                sketches = materialize(
                    filter_by_batch_keys(sketches, members, ["set_id"])
                )
            leaf_members = members.where("NOT crowded")
            leaves.append(
                leaf_members.groupBy("node").agg(
                    F.expr("sort_array(collect_set(set_id)) AS ids")
                )
            )
            oversized = members.where("crowded")
            if oversized.isEmpty():
                break
            oversized = oversized.join(
                prepare_lookup_table(_compute_node_stats(oversized, sketches)), "node"
            )
            is_terminal = F.col("closeness") >= (
                _DENSE_THRESHOLD * self.similarity if steps_left else 0
            )
            unverified_links.append(
                oversized.where(is_terminal).selectExpr(
                    "set_id AS node", "first_set AS neighbour"
                )
            )
            frontier = (
                oversized.where(~is_terminal)
                .groupBy("set_id")
                .agg(F.collect_list("node").alias("nodes"))
            )
            frontier = frontier.join(sketches, "set_id")
        # Near duplicates produce the same leaf in many trees, so deduplicate leaves before comparing.
        unique_leaves = (
            union_all(leaves)
            .select("ids")
            .distinct()
            .selectExpr("xxhash64(ids) AS leaf", "ids")
        )
        leaf_signatures = unique_leaves.selectExpr(
            "leaf", "explode(ids) AS set_id"
        ).join(sketches.drop("probe"), "set_id")
        return union_all(
            [
                find_links_in_groups(leaf_signatures, ["leaf"], link_leaf),
                *unverified_links,
            ]
        )

    def children(
        self, signatures: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route sets, given as row indices into ``signatures``, from their current nodes to child nodes."""
        min_branches, extra_branch_prob = divmod(1 / self.similarity, 1)
        parent_idx, branch_idx = segment_positions(
            int(min_branches) + (nodes >> 11 < int(extra_branch_prob * (1 << 53)))
        )
        hashes = mix64(
            nodes[parent_idx] + (branch_idx + 1).astype(np.uint64) * _GOLDEN_RATIO
        )
        rows = rows[parent_idx]
        return rows, mix64(hashes ^ signatures[rows, hashes % NUM_PERMUTATIONS])

    def _descend(self, frontier: DataFrame) -> DataFrame:
        def descend_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for input_batch in batches:
                for start in range(0, len(input_batch), _SETS_PER_BATCH):
                    batch = input_batch.slice(start, _SETS_PER_BATCH)
                    signatures = (
                        to_bytes_and_offsets(batch["signature"])[0]
                        .view(SIGNATURE_DTYPE)
                        .reshape(-1, NUM_PERMUTATIONS)
                    )
                    rows = np.repeat(
                        np.arange(len(batch)), batch["nodes"].value_lengths().to_numpy()
                    )
                    nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
                    for _ in range(LEVELS_PER_STEP):
                        rows, nodes = self.children(signatures, rows, nodes)
                    yield pa.record_batch(
                        {
                            "node": nodes.view(np.int64),
                            "set_id": batch["set_id"].take(rows),
                        }
                    )

        return frontier.mapInArrow(descend_partition, "node long, set_id long")


def _drop_singleton_nodes(members: DataFrame, max_leaf_size: int) -> DataFrame:
    """Drop members of singleton nodes, and flag those in nodes larger than ``max_leaf_size`` as ``crowded``.

    ``members`` is evaluated twice, because repeating the tree descent is cheaper than materializing it.
    """
    node_sizes = members.groupBy("node").count().where("count > 1")
    node_sizes = materialize(
        node_sizes.select("node", (F.col("count") > max_leaf_size).alias("crowded"))
    )
    num_nodes, num_oversized = node_sizes.selectExpr(
        "count(*)", "count_if(crowded)"
    ).first()
    # Flag the few oversized nodes first, then salt their members' join key with the set id to avoid skew.
    flagged = members.join(
        broadcast_if_small(node_sizes.where("crowded"), num_oversized), "node", "left"
    )
    small_nodes = broadcast_if_small(
        node_sizes.where("NOT crowded").selectExpr("node AS small_node"),
        num_nodes - num_oversized,
    )
    joined = flagged.join(
        small_nodes,
        F.expr("if(crowded, xxhash64(node, set_id), node) = small_node"),
        "left",
    )
    non_singletons = joined.where("crowded OR small_node IS NOT NULL")
    return non_singletons.selectExpr("node", "set_id", "crowded <=> true AS crowded")


def _compute_node_stats(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Compute each node's minimum set id (``first_set``) and estimated mean pairwise similarity (``closeness``).

    With probe bits mapped to +1 or -1, each bit's squared mean estimates the mean pairwise similarity.
    """
    sum_of_squares = " + ".join(
        f"pow(avg(2 * getbit(probe, {bit}) - 1), 2)" for bit in range(PROBE_BITS)
    )
    member_probes = members.join(sketches.select("set_id", "probe"), "set_id")
    mean_similarity = F.expr(f"({sum_of_squares}) / {PROBE_BITS} AS closeness")
    return member_probes.groupBy("node").agg(
        F.min("set_id").alias("first_set"), mean_similarity
    )
