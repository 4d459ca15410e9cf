"""Space-efficient longest common subsequence (LCS) of two sequences (Hirschberg, 1975).

Each row of the dynamic programming (DP) table is an integer bit vector, with a zero bit wherever
the LCS length increases (Crochemore et al., 2001). Time complexity is O(m * n / w) for sequence
lengths m and n and word size w.
"""

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np

# DP tables up to this size are held in memory and backtracked directly.
_TABLE_BITS = 2**27
# Minimum occurrences for caching an item's bitmask; rarer items are cheaper to recompute.
_KEPT_FROM = 8


def _iter_lcs_rows(left: list[int], right: list[int]) -> Iterator[int]:
    """Yield the DP table row for each prefix of `left`, starting with the empty prefix."""
    positions, mask_cache = defaultdict(list), {}
    for pos, item in enumerate(right):
        positions[item].append(pos)
    yield (row := (all_ones := (1 << len(right)) - 1))
    for item in left:
        mask = mask_cache.get(item) or sum(1 << pos for pos in positions[item])
        if len(positions[item]) >= _KEPT_FROM:
            mask_cache[item] = mask
        matched = row & mask
        yield (row := (row + matched | row ^ matched) & all_ones)


def _lcs_prefix_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    [row] = deque(_iter_lcs_rows(left, right), maxlen=1)
    packed = np.frombuffer(row.to_bytes(len(right) // 8 + 1, "little"), np.uint8)
    bits = np.unpackbits(packed, count=len(right), bitorder="little")
    return np.append(0, np.cumsum(bits == 0))


def _align(left: list[int], right: list[int]) -> list[int]:
    if len(left) > 1 and len(left) * len(right) > _TABLE_BITS:
        mid = len(left) // 2
        forward = _lcs_prefix_lengths(left[:mid], right)
        backward = _lcs_prefix_lengths(left[mid:][::-1], right[::-1])
        split = (forward + backward[::-1]).argmax()
        suffix_positions = _align(left[mid:], right[split:])
        return _align(left[:mid], right[:split]) + [
            mid + pos for pos in suffix_positions
        ]
    rows = list(_iter_lcs_rows(left, right))
    column_mask = (1 << len(right)) - 1
    positions = []
    for pos in reversed(range(len(left))):
        increments = ~rows[pos + 1] & column_mask
        if increments.bit_count() > (~rows[pos] & column_mask).bit_count():
            positions.append(pos)
            column_mask = (1 << increments.bit_length() - 1) - 1
    return positions


def find_lcs_positions(left: list[int], right: list[int]) -> set[int]:
    """Return the positions in `left` of a longest common subsequence with `right`."""
    common = set(left) & set(right)
    positions = [pos for pos, item in enumerate(left) if item in common]
    left_common = [left[pos] for pos in positions]
    right_common = [item for item in right if item in common]
    return (
        set(positions)
        if left_common == right_common
        else {positions[i] for i in _align(left_common, right_common)}
    )
