"""A cover tree for exact inner-product search within a score window.

Each vector is augmented with one coordinate so that all have the maximum norm. Queries use 0 for that coordinate, so
their inner products are unchanged but now depend only on the angle, which is a metric. All vectors under a node lie
within the covering radius of its centre, which gives upper and lower bounds on their scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shoplens.llm.batches import run_start_mask

MAX_SCORE = 2**63 - 1
NO_SCORE = -(2**63)

# The covering radius shrinks by this factor from one level to the next.
_LEVEL_RATIO = 1.3
# Cells with fewer vectors than this are scored with their parent, which is cheaper than computing their bounds.
_MIN_NODE_SIZE = 8
# Pad angles by far more than any rounding error, so that a true result is never pruned.
_ANGLE_TOLERANCE = 1e-6

_CENTRE_BATCH_SIZE = 64
_VECTOR_BATCH_SIZE = 512
_WINDOW_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Points:
    """Labelled integer-valued vectors, one per row."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> "Points":
        return Points(self.ids[rows], self.labels[rows], self.vectors[rows])


class TopKSearch:
    """Running top ``k`` points for each score window ``low <= score <= high``. Each window belongs to one anchor.

    A candidate's id must differ from the anchor's. Its label must match the anchor's if ``same_label`` is set, and
    differ otherwise. Ties are broken by smallest id.
    """

    def __init__(
        self,
        anchors: Points,
        anchor_idx: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        k: int,
        same_label: bool,
    ) -> None:
        self.anchors = anchors
        self.anchor_of = anchor_idx
        self.low = low
        self.high = high
        self.same_label = same_label
        self.norms = np.linalg.norm(anchors.vectors, axis=1)
        self.scores = np.full((len(low), k), NO_SCORE)
        self.ids = np.zeros((len(low), k), np.int64)
        self.verified = 0

    def floor(self, windows: np.ndarray) -> np.ndarray:
        """Return the minimum score that can still enter each window's top k."""
        return np.maximum(self.low[windows], self.scores[windows, -1])

    def verify(self, windows: np.ndarray, points: Points) -> None:
        """Compute exact scores for ``points`` and merge those that qualify into each window's top k."""
        unique_idx, inverse = np.unique(self.anchor_of[windows], return_inverse=True)
        anchors = self.anchors[unique_idx]
        shares_label = anchors.labels[:, None] == points.labels
        eligible = (shares_label == self.same_label) & (
            anchors.ids[:, None] != points.ids
        )
        scores = np.where(
            eligible, exact_inner_products(anchors.vectors, points.vectors), NO_SCORE
        )[inverse]
        rows, columns = np.nonzero(
            (scores >= self.floor(windows)[:, None])
            & (scores <= self.high[windows, None])
        )
        self.verified += scores.size
        if len(rows):
            self._admit(windows[rows], scores[rows, columns], points.ids[columns])

    def _admit(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        updated_windows = np.unique(windows)
        k = self.scores.shape[1]
        windows = np.concatenate([np.repeat(updated_windows, k), windows])
        scores = np.append(self.scores[updated_windows], scores)
        ids = np.append(self.ids[updated_windows], ids)
        order = np.lexsort((ids, ~scores, windows))
        top_k_idx = order[
            np.searchsorted(windows[order], updated_windows)[:, None] + np.arange(k)
        ]
        self.scores[updated_windows], self.ids[updated_windows] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )


class CoverTree:
    """Nested nets over ``points``: a node's children cover it, are well separated, and one shares its centre."""

    def __init__(self, points: Points, leaf_size: int = 256) -> None:
        self._points = points
        squared_norms = np.square(points.vectors, dtype=float).sum(axis=1)
        self._sphere = math.sqrt(squared_norms.max(initial=1.0))
        extra_coordinate = np.sqrt(squared_norms.max(initial=1.0) - squared_norms)
        directions = np.column_stack([points.vectors, extra_coordinate]) / self._sphere

        # Each node is an array of member indices, centre first. Children are appended to the list during iteration.
        nodes, radii = [np.arange(len(points.ids))], []
        self._own: list[np.ndarray] = []
        self._children: list[range] = []
        for members in nodes:
            radii.append(_angle(directions[members] @ directions[members[0]]).max())
            direct_members, children = members, []
            if len(members) > leaf_size and radii[-1] > 10 * _ANGLE_TOLERANCE:
                level = (
                    math.floor(math.log(math.pi / radii[-1], _LEVEL_RATIO) + 1e-3) + 1
                )
                cells = [
                    members[cell]
                    for cell in _build_net(
                        directions[members], math.pi / _LEVEL_RATIO**level
                    )
                ]
                children = [cell for cell in cells if len(cell) >= _MIN_NODE_SIZE]
                direct_members = np.concatenate(
                    [
                        members[:0],
                        *(cell for cell in cells if len(cell) < _MIN_NODE_SIZE),
                    ]
                )
            self._own.append(direct_members)
            self._children.append(range(len(nodes), len(nodes) + len(children)))
            nodes += children
        self._centres = np.array([members[0] for members in nodes])
        self._radii = np.array(radii)

    def search(self, search: TopKSearch) -> None:
        """Update the results of ``search`` in place with this tree's points."""
        for start in range(0, len(search.low), _WINDOW_BATCH_SIZE):
            self._descend(
                search,
                np.arange(start, min(start + _WINDOW_BATCH_SIZE, len(search.low))),
            )

    def _descend(self, search: TopKSearch, windows: np.ndarray) -> None:
        """Traverse best-first by upper bound, doubling the number of nodes expanded per window on each pass.

        Windows that expand the same node in a pass share one matrix product.
        """
        nodes, bounds, nodes_per_pass = (
            np.zeros_like(windows),
            np.full(len(windows), np.inf),
            1,
        )
        while len(windows):
            order = np.lexsort((-bounds, windows))
            windows, nodes, bounds = windows[order], nodes[order], bounds[order]
            deferred = (
                np.arange(len(windows)) - np.searchsorted(windows, windows)
                >= nodes_per_pass
            )
            frontier = [(windows[deferred], nodes[deferred], bounds[deferred])]
            frontier += [
                self._open(search, *group)
                for group in _group_by_key(nodes[~deferred], windows[~deferred])
            ]
            windows, nodes, bounds = map(np.concatenate, zip(*frontier))
            may_improve = bounds >= search.floor(windows)
            windows, nodes, bounds, nodes_per_pass = (
                windows[may_improve],
                nodes[may_improve],
                bounds[may_improve],
                2 * nodes_per_pass,
            )

    def _open(
        self, search: TopKSearch, node: int, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score a node's direct members. Return window, child and upper bound wherever a child overlaps a window."""
        direct_members = self._own[node]
        children = np.array(self._children[node], np.int64)
        for start in range(0, len(direct_members), _VECTOR_BATCH_SIZE):
            search.verify(
                windows,
                self._points[direct_members[start : start + _VECTOR_BATCH_SIZE]],
            )
        if not len(children):
            return windows[:0], children, np.empty(0)

        anchor_idx = search.anchor_of[windows]
        norm_product = self._sphere * search.norms[anchor_idx, None]
        queries, centres = _truncate_to_common_width(
            search.anchors.vectors[anchor_idx],
            self._points.vectors[self._centres[children]],
        )
        angles = _angle(queries @ centres.T / np.maximum(norm_product, 1.0))
        radii = self._radii[children] + _ANGLE_TOLERANCE
        upper = (
            norm_product * np.cos(np.maximum(angles - radii, 0.0))
            + norm_product * 1e-12
        ).clip(min=-MAX_SCORE)
        lower = (
            norm_product * np.cos(np.minimum(angles + radii, math.pi))
            - norm_product * 1e-12
        ).clip(max=MAX_SCORE)
        rows, columns = np.nonzero(
            (upper >= search.floor(windows)[:, None])
            & (lower <= search.high[windows, None])
        )
        return windows[rows], children[columns], upper[rows, columns]


def exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products of integer-valued vectors, clamping their magnitude to ``MAX_SCORE``."""
    left, right = _truncate_to_common_width(left, right)
    if (
        left.shape[1] * np.abs(left).max(initial=0) * np.abs(right).max(initial=0)
        < 2**53
    ):
        return (left @ right.T).astype(np.int64)
    as_integers = np.frompyfunc(int, 1, 1)
    return (
        (as_integers(left) @ as_integers(right).T)
        .clip(-MAX_SCORE, MAX_SCORE)
        .astype(np.int64)
    )


def _truncate_to_common_width(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    width = min(left.shape[1], right.shape[1])
    return left[:, :width].astype(float, copy=False), right[:, :width].astype(
        float, copy=False
    )


def _angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1.0, 1.0))


def _build_net(directions: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Yield cells, centre first. Centres are more than ``radius`` apart and within ``radius`` of their members."""
    uncovered = np.arange(len(directions))
    min_cosine = math.cos(radius)
    while len(uncovered):
        candidates = directions[uncovered[:_CENTRE_BATCH_SIZE]]
        is_near = candidates @ candidates.T >= min_cosine
        is_centre = np.zeros(len(candidates), bool)
        for i in range(len(candidates)):
            is_centre[i] = not (is_near[i] & is_centre).any()
        centres, remaining = uncovered[: len(candidates)][is_centre], np.delete(
            uncovered, np.flatnonzero(is_centre)
        )
        cosines = directions[remaining] @ directions[centres].T
        is_covered = cosines.max(axis=1) >= min_cosine
        cell_ids = np.concatenate(
            [np.arange(len(centres)), cosines.argmax(axis=1)[is_covered]]
        )
        yield from (
            cell
            for _, cell in _group_by_key(
                cell_ids, np.concatenate([centres, remaining[is_covered]])
            )
        )
        uncovered = remaining[~is_covered]


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(keys[order]))
    return zip(
        keys[order][group_starts].tolist(), np.split(values[order], group_starts[1:])
    )
