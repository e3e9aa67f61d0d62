"""MinHash signatures for all passages of a text, and interval arithmetic on their start positions.

A Cartesian tree node spanning tokens ``left`` to ``right`` has their minimum hash at its
``center``. Every passage within the span that includes the center shares that MinHash, and the
node is the *compact window* of those passages (Peng et al., "Near-Duplicate Sequence Search at Scale for
Large Language Model Memorization Evaluation", 2023). A text of ``n`` tokens has about ``2n / width``
nodes that span at least ``width`` tokens.
"""

import numpy as np

from tallyworks.llm.arrays import interleave, offsets_to_row_indices

# Multiplying by an odd constant hashes a position; multiplying by its modular inverse recovers it.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the center and the first and last ``width``-token passage start of each node at least ``width`` wide.

    All texts' trees are built together, top-down, one level at a time. Hashes are compared by their upper
    32 bits, with ties broken by hashed position to keep the tree of a repetitive text shallow.
    """
    keys = np.append(hashes, np.uint64(0)).astype("<u8", copy=False)
    doc_indices = offsets_to_row_indices(offsets)
    keys.view("<u4")[:-2:2] = (np.arange(len(hashes)) - offsets[doc_indices]).astype(
        np.uint32
    ) * np.uint32(_HASH_MULTIPLIER)
    left = offsets[:-1]
    right = offsets[1:]
    levels = [np.zeros((3, 0), np.int64)]
    while (is_wide_enough := right - left >= width).any():
        left = left[is_wide_enough]
        right = right[is_wide_enough]
        min_keys = np.minimum.reduceat(keys[: right[-1] + 1], interleave(left, right))[
            ::2
        ]
        center = offsets[doc_indices[left]] + min_keys.astype(np.uint32) * np.uint32(
            _HASH_MULTIPLIER_INVERSE
        )
        levels.append(
            [
                center,
                np.maximum(left, center - width + 1),
                np.minimum(center, right - width),
            ]
        )
        left = interleave(left, center + 1)
        right = interleave(center, right)
    return tuple(np.hstack(levels))


def find_covered_intervals(
    starts: np.ndarray, ends: np.ndarray, depth: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted maximal intervals covered by at least ``depth`` of the half-open input intervals."""
    starts = np.sort(starts)[depth - 1 :]
    ends = np.sort(ends)[: len(starts)]
    starts, ends = starts[starts < ends], ends[starts < ends]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def overlaps_any(
    starts: np.ndarray,
    ends: np.ndarray,
    covered_intervals: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    """Return a mask of the intervals that overlap any interval from ``find_covered_intervals``."""
    return np.searchsorted(covered_intervals[0], ends) > np.searchsorted(
        covered_intervals[1], starts, "right"
    )


def sliding_jaccard(
    tokens_a: np.ndarray, tokens_b: np.ndarray, width: int
) -> np.ndarray:
    """Compute the exact Jaccard similarity of the two ``width``-token windows starting at each position."""
    union_size = _sliding_distinct_count(interleave(tokens_a, tokens_b), 2 * width)[::2]
    return (
        _sliding_distinct_count(tokens_a, width)
        + _sliding_distinct_count(tokens_b, width)
        - union_size
    ) / union_size


def _sliding_distinct_count(tokens: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct 32-bit tokens in the ``width``-token window starting at each position.

    A token is counted in the windows that contain it but not its previous occurrence.
    """
    positions, (prev_pos, next_pos) = np.arange(len(tokens)), _find_next_occurrences(
        tokens
    )
    first_window = np.maximum(positions - width + 1, 0)
    first_window[next_pos] = np.maximum(first_window[next_pos], prev_pos + 1)
    return np.bincount(first_window, minlength=len(tokens)).cumsum() - positions


def repeats_within_window(tokens: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the tokens that repeat within a ``width``-token window, compared by their lower 32 bits."""
    prev_pos, next_pos = _find_next_occurrences(tokens)
    is_repeated = np.zeros(len(tokens), bool)
    in_window = next_pos - prev_pos < width
    is_repeated[prev_pos[in_window]] = is_repeated[next_pos[in_window]] = True
    return is_repeated


def _find_next_occurrences(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of tokens that occur again, and the positions of their next occurrences."""
    sorted_keys = np.sort(
        tokens.astype(np.uint64) << 32 | np.arange(len(tokens), dtype=np.uint64)
    )
    repeat_indices = np.flatnonzero(sorted_keys[1:] >> 32 == sorted_keys[:-1] >> 32)
    return sorted_keys[repeat_indices].astype(np.uint32), sorted_keys[
        repeat_indices + 1
    ].astype(np.uint32)
