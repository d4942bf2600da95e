"""Find overlaps between two tokenisations of the same bytes using merge-path partitioning (Odeh et al., 2012).

Merging the sorted end offsets of the A and B tokens traces a path through the grid of token pairs, and the cells on
the path are the overlapping pairs. A binary search along a diagonal of the grid finds where the path crosses it
without traversing the path. Evenly spaced diagonals therefore split the merge into segments of equal work, regardless
of token and text lengths. The segments are independent, so each is processed as one lane of the vectorised steps.
"""

from dataclasses import dataclass

import numpy as np

STEPS_PER_SEGMENT = 128


@dataclass(frozen=True)
class TokenOverlaps:
    """The A token index, B token index and group id of every overlapping pair, in order.

    A group spans the tokens between two consecutive boundaries shared by both tokenisations.
    """

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray

    @property
    def last_of_groups(self) -> np.ndarray:
        """The index of each group's last pair, which contains the group's last A token and last B token."""
        return np.flatnonzero(np.diff(self.group, append=-1))


def find_diagonal_intersections(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal ``d``, count how many of the first ``d`` merged end offsets come from A. A wins ties."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while (is_active := low < high).any():
        middle = (low + high) // 2
        a_precedes_b = a_ends.take(middle, mode="clip") <= b_ends.take(
            diagonals - middle - 1, mode="clip"
        )
        low = np.where(is_active & a_precedes_b, middle + 1, low)
        high = np.where(is_active & ~a_precedes_b, middle, high)
    return low


def find_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, steps_per_segment: int = STEPS_PER_SEGMENT
) -> TokenOverlaps:
    """Align two strictly increasing arrays of token end offsets that share the same final offset."""
    n_steps = len(a_ends) + len(b_ends)
    diagonals = np.arange(0, n_steps, steps_per_segment)
    a_path, is_group_end, is_overlap = _walk_merge_path(
        a_ends,
        b_ends,
        diagonals,
        find_diagonal_intersections(a_ends, b_ends, diagonals),
        steps_per_segment,
    )
    # Group ids start at 0 in each segment. Offsetting them by the number of groups completed in earlier segments
    # gives a group that spans several segments a single global id.
    completed_counts = is_group_end.cumsum(axis=1, dtype=np.int32)
    group_offsets = (
        completed_counts[:, -1].cumsum(dtype=np.int32) - completed_counts[:, -1]
    )
    group_ids = completed_counts - is_group_end + group_offsets[:, None]
    overlap_steps = np.flatnonzero(is_overlap.ravel()[:n_steps])
    a_indices = a_path.ravel().take(overlap_steps)
    return TokenOverlaps(
        a_indices, overlap_steps - a_indices, group_ids.ravel().take(overlap_steps)
    )


def _walk_merge_path(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    diagonals: np.ndarray,
    a_indices: np.ndarray,
    n_steps: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per segment and step, the A token index, whether both tokens end together, and whether they overlap.

    After a tie the path still has to consume B's end offset, in a cell whose tokens are adjacent but do not overlap.
    """
    b_indices = diagonals - a_indices
    a_path = np.empty((n_steps, len(a_indices)), np.int32)
    ties = np.empty((n_steps + 1, len(a_indices)), bool)
    ties[0] = (a_indices > 0) & (
        a_ends.take(a_indices - 1, mode="clip") == b_ends.take(b_indices, mode="clip")
    )
    for step in range(n_steps):
        a_end = a_ends.take(a_indices, mode="clip")
        b_end = b_ends.take(b_indices, mode="clip")
        a_path[step], ties[step + 1] = a_indices, a_end == b_end
        a_indices = a_indices + (a_end <= b_end)
        b_indices = b_indices + (a_end > b_end)
    return a_path.T.copy(), ties[1:].T.copy(), ~ties[:-1].T.copy()
