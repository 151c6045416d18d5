"""Cluster near-duplicate documents with a chosen-path similarity join on word shingles and exact verification.

1. Documents with identical shingle sets are deduplicated to one set, so exact duplicates add no further cost.
2. Chosen-path trees on the MinHash signatures connect candidate sets into neighbourhoods.
3. The text of each set in a neighbourhood is fetched once, and links are verified by exact Jaccard similarity.

Links are kept only if they merge separate components, so a group of n near-duplicates yields O(n) links, not O(n^2).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.graphs import connected_components
from tenura.llm.chosen_path import LEAF_SETS, RECALL, ForestConfig
from tenura.llm.linking import (
    Link,
    make_signature_matcher,
    find_links_in_groups,
    find_spanning_links,
)
from tenura.llm.runtime import prepare_workers
from tenura.llm.shingles import SHINGLE_WORDS, shingle_sets, sketch_column
from tenura.llm.texts import lengths_to_offsets, segment_sums
from tenura.sources.scratch import prepare_lookup_table, materialize

SIMILARITY = 0.75
# A task compares two blocks of about this many shingles each.
BLOCK_SHINGLES = 500_000

# Fixed overhead per set, in shingles, which bounds the number of short texts in a block.
_SET_WEIGHT = 250
_COMPARISON_COLUMNS = ("label", "signature", "text")


def near_duplicate_classes(
    documents: DataFrame,
    threshold: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
    leaf_sets: int = LEAF_SETS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each ``doc_id, text`` row to a cluster, returning ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if the Jaccard similarity of their sets of lowercase word shingles is at least
    ``threshold``. There are no false positives, and each link is found with probability at least ``recall``.
    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. A text
    shorter than a shingle counts as one shingle. Null and blank texts, and rows with a null id, are never linked and
    always kept. Duplicate rows get identical results, other columns are ignored, and empty input returns no rows.
    """
    prepare_workers(documents.sparkSession)
    forest = ForestConfig.for_recall(threshold, recall)
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(text) AS text",
        "xxhash64(text) AS text_hash",
    )
    sketches = texts.withColumn("sketch", sketch_column(shingle_words)).select(
        "doc_id", "text_hash", "sketch.*"
    )
    is_eligible = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
    sketches = materialize(
        sketches.withColumn("digest", F.when(is_eligible, F.col("digest")))
    )
    unique_sets = materialize(_deduplicate_sketches(sketches))
    neighbourhoods = _find_components(
        forest.candidate_links(unique_sets, leaf_sets)
    ).toDF("set_id", "neighbourhood")
    verifier = _ExactJaccardVerifier(
        Fraction(str(threshold)), shingle_words, forest.min_agreement, block_shingles
    )
    labels = verifier.labels(
        _with_texts(
            unique_sets.join(prepare_lookup_table(neighbourhoods), "set_id"), texts
        )
    )
    clusters = unique_sets.join(labels, "set_id", "left").where(
        "label IS NOT NULL OR copies > 1"
    )
    clusters = materialize(
        clusters.selectExpr("digest", "doc_id", "coalesce(label, set_id) AS label")
    )
    min_doc_ids = prepare_lookup_table(
        clusters.groupBy("label").agg(F.min("doc_id").alias("smallest"))
    )
    cluster_by_digest = prepare_lookup_table(
        clusters.join(min_doc_ids, "label").select("digest", "smallest")
    )
    resolved = sketches.join(cluster_by_digest, "digest", "left")
    resolved = resolved.selectExpr(
        "doc_id", "n_shingles", "coalesce(smallest, doc_id) AS component_id"
    )
    return resolved.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    documents: DataFrame, threshold: float = SIMILARITY
) -> DataFrame:
    """Return each cluster's representative document with all its columns, keeping at most one row per non-null id."""
    clusters = near_duplicate_classes(documents, threshold).where("doc_id IS NOT NULL")
    dedup_status = clusters.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("copies")
    )
    dedup_status = materialize(dedup_status.where("NOT kept OR copies > 1"))
    deduped = documents.join(
        prepare_lookup_table(dedup_status.select("doc_id")), "doc_id", "anti"
    )
    duplicate_ids = dedup_status.where("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        deduped = deduped.unionByName(
            documents.join(
                prepare_lookup_table(duplicate_ids), "doc_id", "semi"
            ).dropDuplicates(["doc_id"])
        )
    return deduped.to(documents.schema)


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one row per shingle set, with a ``set_id``, a ``copies`` count and its lowest-id document's sketch."""
    first_sketch = F.min(
        F.struct("doc_id", "text_hash", "n_shingles", "probe", "signature")
    ).alias("first")
    unique_sets = (
        sketches.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(first_sketch, F.count("*").alias("copies"))
    )
    return unique_sets.select(
        F.monotonically_increasing_id().alias("set_id"), "digest", "copies", "first.*"
    )


def _with_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    members = materialize(members)
    member_keys = prepare_lookup_table(members.select("doc_id", "text_hash", "set_id"))
    set_texts = (
        texts.join(member_keys, ["doc_id", "text_hash"])
        .groupBy("set_id")
        .agg(F.first("text").alias("text"))
    )
    columns = (
        "set_id",
        "neighbourhood",
        f"n_shingles + {_SET_WEIGHT} AS weight",
        "signature",
        "text",
    )
    return materialize(members.join(set_texts, "set_id").selectExpr(*columns))


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links, passes_by_id=2)


@dataclass(frozen=True)
class _ExactJaccardVerifier:
    """Splits neighbourhoods of any size into verified clusters, comparing at most two blocks of sets at a time."""

    threshold: Fraction
    shingle_words: int
    min_agreement: int
    block_shingles: int

    def labels(self, members: DataFrame) -> DataFrame:
        """Return each member's ``set_id`` and cluster ``label``.

        Adjacent blocks are compared first. This fully resolves neighbourhoods of one or two blocks. In larger ones it
        connects any big group of near-duplicates, since such a group has members in every block.
        """
        blocked = self._in_blocks(
            members.withColumn("label", F.col("set_id")), ["neighbourhood"]
        )
        tile_ids = (
            "sequence(greatest(block - 1, 0), least(block, greatest(blocks - 2, 0)))"
        )
        tiles = blocked.withColumn("tile", F.explode(F.expr(tile_ids)))
        keys = ["neighbourhood", "tile"]
        small_group_links, large_group_links = (
            find_links_in_groups(
                tiles.where(size_filter).select(*keys, *_COMPARISON_COLUMNS),
                keys,
                self.confirm,
            )
            for size_filter in ("blocks <= 2", "blocks > 2")
        )
        labels = _relabel(blocked.where("blocks <= 2"), small_group_links).select(
            "set_id", "label"
        )
        unresolved = blocked.where("blocks > 2").drop("block", "blocks")
        if unresolved.isEmpty():
            return labels
        unresolved = _relabel(unresolved, _find_components(large_group_links))
        resolved = _relabel(
            unresolved, _find_components(self._remaining_links(unresolved))
        )
        return labels.union(resolved.select("set_id", "label"))

    def confirm(
        self,
        labels: Sequence[int],
        signatures: Sequence[bytes],
        texts: Sequence[str],
        sides: Sequence[bool] = (),
    ) -> set[Link]:
        """Return one group's verified links. Signatures prune most pairs, and exact Jaccard verifies the rest."""
        sets = shingle_sets(pa.array(texts, pa.large_string()), self.shingle_words)
        sizes = np.fromiter(map(len, sets), np.int64)
        codes, unique_shingles = pd.factorize(np.concatenate(sets))
        sets, shingle_mask = np.split(codes, lengths_to_offsets(sizes)[1:-1]), np.zeros(
            len(unique_shingles), bool
        )
        prefilter = make_signature_matcher(signatures, self.min_agreement)
        threshold = self.threshold.limit_denominator()

        def filter_similar(member: int, candidates: np.ndarray) -> np.ndarray:
            if not len(candidates := prefilter(member, candidates)):
                return candidates
            shingle_mask[sets[member]] = True
            intersection_sizes = segment_sums(
                shingle_mask[np.concatenate([sets[i] for i in candidates])],
                lengths_to_offsets(sizes[candidates]),
            )
            shingle_mask[sets[member]] = False
            union_sizes = sizes[member] + sizes[candidates] - intersection_sizes
            return candidates[
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            ]

        return find_spanning_links(labels, filter_similar, sides)

    def _remaining_links(self, members: DataFrame) -> DataFrame:
        """Compare each block outside a neighbourhood's largest cluster with itself and all other blocks."""
        cluster_weights = members.groupBy("neighbourhood", "label").agg(
            F.sum("weight").alias("weight")
        )
        largest_clusters = cluster_weights.groupBy("neighbourhood").agg(
            F.expr("max_by(label, struct(weight, label)) AS core")
        )
        members = members.join(
            prepare_lookup_table(largest_clusters), "neighbourhood"
        ).withColumn("in_core", F.expr("label = core"))
        blocked = self._in_blocks(members, ["neighbourhood", "in_core"])
        block_counts = blocked.groupBy("neighbourhood").agg(
            F.expr("max(if(in_core, blocks, 0)) AS core_blocks"),
            F.expr("max(if(in_core, 0, blocks)) AS other_blocks"),
        )
        # Blocks of the largest cluster get negative ids and are never compared with each other.
        blocked = blocked.join(
            prepare_lookup_table(block_counts.where("other_blocks > 0")),
            "neighbourhood",
        )
        blocked = blocked.withColumn("block", F.expr("if(in_core, -1 - block, block)"))
        partner_blocks = F.expr(
            "sequence(if(in_core, 0, -core_blocks), other_blocks - 1)"
        )
        tiles = blocked.withColumn("partner", F.explode(partner_blocks)).selectExpr(
            "neighbourhood",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            *_COMPARISON_COLUMNS,
            "block > partner AS side",
        )
        return find_links_in_groups(
            tiles, ["neighbourhood", "low", "high"], self.confirm
        )

    def _in_blocks(self, members: DataFrame, keys: list[str]) -> DataFrame:
        n_blocks = F.expr(
            f"least(ceil(sum(weight) / {self.block_shingles}), count(*)) AS blocks"
        )
        block_counts = members.groupBy(*keys).agg(n_blocks)
        joined = members.join(
            prepare_lookup_table(block_counts.where("blocks > 1")), keys, "left"
        ).fillna(1, ["blocks"])
        return joined.withColumn("block", F.expr("pmod(xxhash64(set_id), blocks)"))


def _relabel(members: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Replace labels using a two-column (old, new) mapping table, leaving unmapped labels unchanged."""
    joined = members.join(
        prepare_lookup_table(label_mapping.toDF("label", "new_label")), "label", "left"
    )
    return joined.withColumn("label", F.coalesce("new_label", "label")).drop(
        "new_label"
    )
