"""Edit similarity verification using banded sequence alignment.

The *similarity* of two sequences is one minus their edit distance divided by the longer length.
"""

from collections.abc import Iterator

import numpy as np

from barlab.llm.batches import lengths_to_offsets
from barlab.llm.order_minhash import label_occurrences


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most ``max_edits``.

    Tracks the furthest row reached on each diagonal as the edit count grows (Ukkonen, 1985). The band
    covers only diagonals that are reachable so far and can reach the end with the remaining edits.
    """
    target_diag = len(right) - len(left)
    centre = max_edits + 1
    if abs(target_diag) > max_edits:
        return False
    diagonals = np.arange(-centre, centre + 1)
    last_rows = np.minimum(len(left), len(right) - diagonals)
    frontier = np.where(diagonals == 0, -1, -2)
    padded_left = np.resize(left, len(left) + 1)
    padded_right = np.resize(right, len(right) + 1)
    for edits in range(max_edits + 1):
        low = centre + max(-edits, target_diag - (max_edits - edits), -len(left))
        high = centre + min(edits, target_diag + (max_edits - edits), len(right)) + 1
        rows = np.maximum(
            np.maximum(frontier[low:high], frontier[low + 1 : high + 1]) + 1,
            frontier[low - 1 : high - 1],
        )
        rows = np.minimum(rows, last_rows[low:high])
        columns = rows + diagonals[low:high]
        for i in (padded_left[rows] == padded_right[columns]).nonzero()[0]:
            rows[i] += _common_prefix_length(left[rows[i] :], right[columns[i] :])
        frontier[low:high] = rows
        if frontier[centre + target_diag] == len(left):
            return True
    return False


def are_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Check whether the edit similarity is at least ``threshold``."""
    max_edits = int(_allowed_edits(max(len(left), len(right)), threshold))
    # Fast path: the Hamming distance (main diagonal only) is often enough to confirm a match.
    if len(left) == len(right) and np.count_nonzero(left != right) <= max_edits:
        return True
    return is_within_edit_distance(left, right, max_edits)


def find_spanning_edges(
    cluster_ids: np.ndarray, sequences: list[np.ndarray], threshold: float
) -> Iterator[tuple]:
    """Yield the edges of a spanning forest that connects clusters with similar members.

    An alignment cannot match more elements than two sequences share, so an overlap filter prunes most
    pairs without false negatives. Remaining pairs are aligned only if their clusters are not yet merged.
    """
    cluster_ids = cluster_ids.copy()
    lengths = np.array([len(sequence) for sequence in sequences])
    occurrence_labels = np.concatenate(
        [label_occurrences(sequence) for sequence in sequences]
    )
    unique_labels, label_ids = np.unique(occurrence_labels, return_inverse=True)
    offsets = lengths_to_offsets(lengths)
    for i, sequence in enumerate(sequences):
        remaining = slice(i + 1, len(sequences))
        is_unmerged = cluster_ids[remaining] != cluster_ids[i]
        if not is_unmerged.any():
            continue
        has_label = np.zeros(len(unique_labels), np.int8)
        next_start = offsets[i + 1]
        has_label[label_ids[offsets[i] : next_start]] = 1
        overlaps = np.add.reduceat(
            has_label[label_ids[next_start:]],
            offsets[remaining] - next_start,
            dtype=np.int64,
        )
        max_lens = np.maximum(lengths[remaining], len(sequence))
        for j in (
            i
            + 1
            + np.flatnonzero(
                is_unmerged
                & (max_lens - overlaps <= _allowed_edits(max_lens, threshold))
            )
        ):
            if cluster_ids[j] != cluster_ids[i] and are_similar(
                sequence, sequences[j], threshold
            ):
                yield cluster_ids[i], cluster_ids[j]
                cluster_ids[cluster_ids == cluster_ids[j]] = cluster_ids[i]


def _allowed_edits(length, threshold: float):
    return np.floor((1 - threshold) * length + 1e-6)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    start, min_length = 0, min(len(left), len(right))
    while start < min_length:
        stop = min(min_length, 2 * start + 256)
        mismatches = (left[start:stop] != right[start:stop]).nonzero()[0]
        if len(mismatches):
            return start + mismatches[0]
        start = stop
    return min_length
