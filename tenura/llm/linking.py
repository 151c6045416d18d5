"""Link similar members of bounded-size groups within a task, without materializing all pairs."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenura.llm.runtime import repartition_by_keys
from tenura.llm.shingles import SIGNATURE_DTYPE, NUM_PERMUTATIONS

Link = tuple[int, int]
# Takes a member index and candidate indices, and returns the candidates that are similar to the member.
SimilarityPredicate = Callable[[int, np.ndarray], np.ndarray]

_LINKS_PER_BATCH = 65_536


def find_links_in_groups(
    members: DataFrame, keys: Sequence[str], link_fn: Callable[..., Iterable[Link]]
) -> DataFrame:
    """Apply ``link_fn`` to each group's non-key columns, passed as tuples, and return ``node, neighbour`` links.

    There are many groups and most are tiny, so they stream through one UDF call per task to avoid per-group overhead.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            [column.to_numpy(zero_copy_only=False).tolist() for column in batch]
            for batch in batches
        )
        groups = groupby(
            chain.from_iterable(zip(*batch) for batch in columns),
            itemgetter(*range(len(keys))),
        )
        links = chain.from_iterable(
            link_fn(*list(zip(*rows))[len(keys) :]) for _, rows in groups
        )
        while link_batch := set(islice(links, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(sorted(link_batch), np.int64).T), ["node", "neighbour"]
            )

    keys_first = members.select(
        *keys, *(name for name in members.columns if name not in keys)
    )
    return (
        repartition_by_keys(keys_first, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(link_partition, "node long, neighbour long")
    )


def find_spanning_links(
    labels: Sequence[int],
    filter_similar: SimilarityPredicate,
    sides: Sequence[bool] = (),
) -> set[Link]:
    """Merge the labels of similar members, and link each label to the smallest one in its connected component.

    Compares all pairs, or only cross-side pairs if there are two ``sides``. Pairs that are already connected are
    skipped, so a group of near-duplicates costs one comparison per member.
    """
    components = np.array(labels, np.int64)
    indices = np.arange(len(labels))
    left, right = (
        (np.flatnonzero(sides), indices[~np.array(sides)])
        if len(set(sides)) > 1
        else (indices[:-1], None)
    )
    for member in left.tolist():
        candidates = indices[member + 1 :] if right is None else right
        candidates = candidates[components[candidates] != components[member]]
        if len(candidates) and len(matches := filter_similar(member, candidates)):
            merged_labels = np.append(components[matches], components[member])
            components[np.isin(components, merged_labels, kind="sort")] = (
                merged_labels.min()
            )
    return {
        (label, root)
        for label, root in zip(labels, components.tolist())
        if label != root
    }


def make_signature_matcher(
    signatures: Sequence[bytes], min_agreement: int
) -> SimilarityPredicate:
    """Build a predicate that matches members whose signatures agree in at least ``min_agreement`` positions."""
    minhashes = np.frombuffer(b"".join(signatures), SIGNATURE_DTYPE).reshape(
        -1, NUM_PERMUTATIONS
    )

    def filter_similar(member: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[
            (minhashes[candidates] == minhashes[member]).sum(axis=1, dtype=np.uint16)
            >= min_agreement
        ]

    return filter_similar
