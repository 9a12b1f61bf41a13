"""An R-tree over count vectors for pruning candidate pairs in set similarity search.

Each set's elements are hashed into buckets, and the bucket counts form a vector. The overlap of two sets is at most the
sum of their element-wise minima, and a bounding box's upper corner bounds that sum for every vector inside it. See
Zhang et al., "An efficient framework for exact set similarity search using tree structure indexes", 2017.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from airshed.llm.arrays import offsets_to_parent_indices, concat_ranges

VECTOR_DIMENSIONS = 128
_FAN_OUT = 8
_COMPARISON_BATCH_SIZE = 2**13


def build_count_vectors(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one count vector for each set of hashed ``keys``."""
    flat_idx = (
        offsets_to_parent_indices(offsets) * VECTOR_DIMENSIONS
        + keys % VECTOR_DIMENSIONS
    )
    return (
        np.bincount(flat_idx, minlength=(len(offsets) - 1) * VECTOR_DIMENSIONS)
        .astype(np.int32)
        .reshape(-1, VECTOR_DIMENSIONS)
    )


class SetVectors(NamedTuple):
    """The count ``vectors``, ``sizes`` and ``labels`` of a batch of sets. Sets with the same label are never paired."""

    vectors: np.ndarray
    sizes: np.ndarray
    labels: np.ndarray


class _BoundingBoxes(NamedTuple):
    upper: np.ndarray
    least_size: np.ndarray
    least_label: np.ndarray
    greatest_label: np.ndarray


class CountTree:
    """An R-tree of count vectors, bulk-loaded bottom-up in input order."""

    def __init__(self, points: SetVectors):
        self.levels = [_BoundingBoxes(*points, points.labels)]
        while (num_nodes := len(self.levels[-1].upper)) > 1:
            group_starts = np.arange(0, num_nodes, _FAN_OUT)
            reductions = zip(
                (np.maximum, np.minimum, np.minimum, np.maximum), self.levels[-1]
            )
            self.levels.append(
                _BoundingBoxes(
                    *(
                        ufunc.reduceat(bounds, group_starts)
                        for ufunc, bounds in reductions
                    )
                )
            )

    def search(
        self,
        probes: SetVectors,
        starts: np.ndarray,
        ends: np.ndarray,
        threshold_pct: int,
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidate (probe, point) index pairs whose Jaccard similarity may reach ``threshold_pct``.

        Probe ``i`` is compared only with the points in the range ``[starts[i], ends[i])``.
        """
        active_probes = np.flatnonzero(ends > starts)
        stack = (
            [
                (
                    len(self.levels) - 1,
                    np.stack([active_probes, np.zeros_like(active_probes)]),
                )
            ]
            if len(active_probes)
            else []
        )
        while stack:
            level, pairs = stack.pop()
            if pairs.shape[1] > _COMPARISON_BATCH_SIZE:
                stack += [(level, half) for half in np.array_split(pairs, 2, axis=1)]
                continue
            probe_idx, box_idx = pairs = pairs[
                :, _may_match(probes, self.levels[level], *pairs, threshold_pct)
            ]
            if not level:
                yield pairs
            elif len(probe_idx):
                points_per_child = _FAN_OUT ** (level - 1)
                first_child = np.maximum(
                    box_idx * _FAN_OUT, starts[probe_idx] // points_per_child
                )
                child_counts = (
                    np.minimum(
                        (box_idx + 1) * _FAN_OUT,
                        (ends[probe_idx] - 1) // points_per_child + 1,
                    )
                    - first_child
                )
                stack.append(
                    (
                        level - 1,
                        np.stack(
                            [
                                probe_idx.repeat(child_counts),
                                concat_ranges(first_child, child_counts),
                            ]
                        ),
                    )
                )


def _may_match(
    probes: SetVectors,
    boxes: _BoundingBoxes,
    probe_idx: np.ndarray,
    box_idx: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    overlap = np.minimum(probes.vectors[probe_idx], boxes.upper[box_idx]).sum(axis=1)
    union = probes.sizes[probe_idx] + np.maximum(boxes.least_size[box_idx] - overlap, 0)
    label = probes.labels[probe_idx]
    has_other_label = (boxes.least_label[box_idx] != label) | (
        boxes.greatest_label[box_idx] != label
    )
    return has_other_label & (100 * overlap >= threshold_pct * union)
