"""Connected components for graphs of any size and topology."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.key_sets import join_lookup
from tenura.functions.rows import broadcast_if_small
from tenura.sources.scratch import materialize


def connected_components(input_edges: DataFrame, passes_by_id: int = 0) -> DataFrame:
    """Label each ``node`` in an edge list (``node``, ``neighbour``) with its ``component``, the id of one member.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each pass merges every node into the neighbour
    with the lowest hash and continues on the contracted graph. The graph shrinks by a constant factor per pass
    regardless of topology, so a chain of a million edges takes tens of passes. Each pass is materialized, which
    truncates the lineage and tolerates executor loss.

    The first ``passes_by_id`` passes use the lowest id instead, which contracts a star centred on its smallest node
    in a single pass.
    """
    edges = materialize(
        input_edges.where("node <> neighbour")
        .selectExpr("stack(2, node, neighbour, neighbour, node) AS (node, neighbour)")
        .distinct()
    )
    # For each pass: the node-to-leader mapping and the edge count, which is an upper bound on the node count.
    passes: list[tuple[DataFrame, int]] = []
    while edge_count := edges.count():
        rank_template = (
            "{}" if len(passes) < passes_by_id else f"xxhash64({len(passes)}, {{}})"
        )
        leaders = materialize(_choose_leaders(edges, rank_template.format))
        passes.append((leaders, edge_count))
        edges = materialize(_contract_edges(edges, leaders, edge_count))
    labels = edges.selectExpr("node", "node AS component")
    max_label_count = 0
    for leaders, edge_count in reversed(passes):
        leader_labels = broadcast_if_small(
            labels.withColumnRenamed("node", "leader"), max_label_count
        )
        labels = leaders.join(leader_labels, "leader", "left").selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
        max_label_count = edge_count
    return labels


def _choose_leaders(edges: DataFrame, rank: Callable[[str], str]) -> DataFrame:
    candidate_expr = (
        f"if({rank('neighbour')} < {rank('node')}, neighbour, node) AS candidate"
    )
    leader_expr = F.expr(f"min_by(candidate, {rank('candidate')}) AS leader")
    return edges.selectExpr("node", candidate_expr).groupBy("node").agg(leader_expr)


def _contract_edges(edges: DataFrame, leaders: DataFrame, edge_count: int) -> DataFrame:
    with_leaders = join_lookup(edges, leaders, edge_count, ["node"])
    with_leaders = join_lookup(
        with_leaders,
        leaders.selectExpr("node AS neighbour", "leader AS other_leader"),
        edge_count,
        ["neighbour"],
    )
    return (
        with_leaders.where("leader <> other_leader")
        .selectExpr("leader AS node", "other_leader AS neighbour")
        .distinct()
    )
