"""Pivot-based similarity join over a bounded-size tile of sets, run within one task (based on Jacox and Samet, 2008)."""

import numpy as np
import pandas as pd
import pyarrow as pa

from claimloom.llm.links import summarize_tile
from claimloom.llm.segments import bounds_from_lengths, segment_ids, segment_sums
from claimloom.llm.shingles import JaccardThreshold
from claimloom.llm.tasks import Columns

NUM_PIVOTS = 8
MAX_REMAINING_WORK_RATIO = 0.7
"""A split into regions is only used if at most this fraction of the comparisons remains."""

_UNRELATED_DISTANCE = 0.9
# Widens each window so that floating-point rounding cannot exclude a set.
_WINDOW_TOLERANCE = 1e-9
_LEAF_PAIRS = 1024
_MAX_MATRIX_CELLS = 4 << 20


def outer_region_radius(threshold: JaccardThreshold) -> float:
    """Return the maximum radius of a pivot's region, beyond which sets fall into the outer region.

    Unrelated sets are equidistant from all pivots and would fall into every window. To avoid this, an extra outer
    region has a virtual pivot that is treated as being at this distance from every set.
    """
    return _UNRELATED_DISTANCE - threshold.distance


def in_window(distance, nearest_distance, threshold: JaccardThreshold):
    """Return whether a set at `distance` from a pivot could link to a set in that pivot's region.

    By the triangle inequality, this requires `distance` to exceed the distance to the set's nearest pivot by at most
    twice the threshold distance, and the region radius by at most the threshold distance. Accepts columns or arrays.
    """
    near_boundary = (
        distance <= nearest_distance + 2 * threshold.distance + _WINDOW_TOLERANCE
    )
    return near_boundary & (distance <= _UNRELATED_DISTANCE + _WINDOW_TOLERANCE)


def join_tile(
    left: pa.Table, right: pa.Table | None, threshold: JaccardThreshold
) -> Columns:
    """Find the links between two tables, or within `left` if `right` is None, in the format of `summarize_tile`.

    The tables have the columns node, copies, shingles and `earlier`, a list of other regions. A pair that shares
    one of those regions is handled there and skipped here, to avoid double counting.
    """
    combined = left if right is None else pa.concat_tables([left, right])
    tile, earlier_regions = (
        _Tile(combined[name].combine_chunks(), threshold)
        for name in ("shingles", "earlier")
    )
    right_offset = 0 if right is None else len(left)
    adjacency = np.zeros((len(left), len(combined) - right_offset), bool)
    for members, candidates in tile.regions(
        np.arange(len(left)), np.arange(right_offset, len(combined))
    ):
        is_new_pair = earlier_regions.overlaps(members, candidates) == 0
        adjacency[np.ix_(members, candidates - right_offset)] = (
            tile.links(members, candidates) & is_new_pair
        )
    return summarize_tile(adjacency, left, right)


class _Tile:
    def __init__(self, sets: pa.ListArray, threshold: JaccardThreshold):
        self._threshold = threshold
        self._sizes = sets.value_lengths().to_numpy().astype(np.int64)
        codes, _ = pd.factorize(sets.flatten().to_numpy())
        is_shared = np.bincount(codes)[codes] > 1
        self._shared = pa.ListArray.from_arrays(
            bounds_from_lengths(
                segment_sums(is_shared, bounds_from_lengths(self._sizes))
            ),
            codes[is_shared],
        )

    def regions(
        self, members: np.ndarray, candidates: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Recursively partition by nearest pivot into small (members, candidates) groups that cover every linked pair."""
        num_pairs = len(members) * len(candidates)
        if (
            num_pairs <= _LEAF_PAIRS
            or min(len(members), len(candidates)) <= 2 * NUM_PIVOTS
        ):
            return [(members, candidates)] if num_pairs else []
        pivots = np.random.default_rng(num_pairs).choice(
            members, NUM_PIVOTS, replace=False
        )
        nearest_pivot = self._distances(members, pivots).argmin(axis=1)
        distances = self._distances(candidates, pivots)
        windows = in_window(
            distances, distances.min(axis=1, keepdims=True), self._threshold
        )
        subregions = [
            (members[nearest_pivot == pivot], candidates[window])
            for pivot, window in enumerate(windows.T)
        ]
        if (
            sum(
                len(sub_members) * len(sub_candidates)
                for sub_members, sub_candidates in subregions
            )
            > MAX_REMAINING_WORK_RATIO * num_pairs
        ):
            return [(members, candidates)]
        return [
            region
            for sub_members, sub_candidates in subregions
            for region in self.regions(sub_members, sub_candidates)
        ]

    def links(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        column_sizes = self._sizes[columns]
        overlaps_and_sizes = zip(self.overlaps(rows, columns), self._sizes[rows])
        return np.array(
            [
                self._threshold.is_met(
                    overlaps.astype(np.int64), row_size, column_sizes
                )
                for overlaps, row_size in overlaps_and_sizes
            ]
        )

    def _distances(self, rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return Jaccard distances with one column per pivot, plus a final column for the outer region."""
        overlaps = self.overlaps(rows, pivots)
        distances = 1 - overlaps / (
            self._sizes[rows, None] + self._sizes[pivots] - overlaps
        )
        return np.column_stack(
            [distances, np.full(len(rows), outer_region_radius(self._threshold))]
        )

    def overlaps(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Compute exact intersection sizes by multiplying indicator matrices over the shingles common to both sides."""
        sides = [self._shared.take(rows), self._shared.take(columns)]
        codes = [side.values.to_numpy() for side in sides]
        set_indices = [segment_ids(side.offsets.to_numpy()) for side in sides]
        common_codes = pd.Index(np.intersect1d(*codes))
        positions = [common_codes.get_indexer(side_codes) for side_codes in codes]
        overlaps = np.zeros((len(rows), len(columns)), np.int32)
        batch_size = max(_MAX_MATRIX_CELLS // max(len(rows), len(columns)), 1)
        for start in range(0, len(common_codes), batch_size):
            stop = min(start + batch_size, len(common_codes))
            left_matrix, right_matrix = (
                np.zeros((len(side), stop - start), np.float32) for side in sides
            )
            for matrix, set_index, position in zip(
                (left_matrix, right_matrix), set_indices, positions
            ):
                in_batch = (position >= start) & (position < stop)
                matrix[set_index[in_batch], position[in_batch] - start] = 1
            overlaps += (left_matrix @ right_matrix.T).astype(np.int32)
        return overlaps
