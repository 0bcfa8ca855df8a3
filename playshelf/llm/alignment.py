"""Banded edit distance between sequences of hashes."""

import numpy as np

# Number of diagonals, beyond the length difference, to try before falling back to the full band.
_NARROW_BAND = 28


def banded_edit_distance(longer: list[int], shorter: list[int], band: int) -> int:
    """Return the minimum alignment cost within the band: the edit distance if at most ``band``, else an upper bound.

    Each column of the band is encoded as two bit vectors, ``vp`` and ``vn``, of positive and negative vertical deltas
    (Myers, 1999), and the band slides down one row per column (Hyyrö, 2003).
    """
    slack = (band - len(longer) + len(shorter)) // 2
    width = len(longer) - len(shorter) + 2 * slack + 1
    band_mask = (1 << width) - 1
    bottom_bit = 1 << (width - 1)
    vp = band_mask
    vn = 0
    top_row = 0
    boundary_cost = 0
    next_row = 0
    match_masks: dict[int, tuple[int, int]] = {}
    for column, symbol in enumerate(shorter):
        if column > slack:
            boundary_cost += (vp & 1) - (vn & 1)
            vp = vp >> 1 | bottom_bit
            vn = vn >> 1
            top_row = top_row + 1
        for row_symbol in longer[next_row : top_row + width]:
            base_row, mask = match_masks.get(row_symbol, (next_row, 0))
            if base_row < top_row:
                mask >>= top_row - base_row
                base_row = top_row if mask else next_row
            match_masks[row_symbol] = base_row, mask | 1 << (next_row - base_row)
            next_row += 1

        base_row, mask = match_masks.get(symbol, (top_row, 0))
        eq = (
            mask << (base_row - top_row)
            if base_row >= top_row
            else mask >> (top_row - base_row)
        )
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp = (vn | ~(d0 | vp)) << 1 | 1
        vp = ((d0 & vp) << 1 | ~(d0 | hp)) & band_mask
        vn = d0 & hp & band_mask
        boundary_cost += 1
    remaining_mask = (1 << (len(longer) - top_row)) - 1
    return (
        boundary_cost
        + (vp & remaining_mask).bit_count()
        - (vn & remaining_mask).bit_count()
    )


def is_within_edit_distance(left: np.ndarray, right: np.ndarray, limit: int) -> bool:
    """Return whether the Levenshtein distance between the two sequences is at most ``limit``."""
    shorter, longer = sorted((left, right), key=len)
    length_diff = len(longer) - len(shorter)
    if length_diff > limit:
        return False
    # Any alignment gives an upper bound on the distance, so try the narrowest first: those with a single gap.
    left_aligned_mismatches = np.cumsum(np.append(0, longer[: len(shorter)] != shorter))
    right_aligned_mismatches = np.cumsum(np.append(0, longer[length_diff:] != shorter))
    if (
        length_diff
        + right_aligned_mismatches[-1]
        + (left_aligned_mismatches - right_aligned_mismatches).min()
        <= limit
    ):
        return True
    if len(longer) - _match_count_upper_bound(longer, shorter, limit) > limit:
        return False
    bands = sorted({min(limit, length_diff + _NARROW_BAND), limit})
    return any(
        banded_edit_distance(longer.tolist(), shorter.tolist(), band) <= limit
        for band in bands
    )


def _match_count_upper_bound(longer: np.ndarray, shorter: np.ndarray, band: int) -> int:
    """Bound the number of matches in any banded alignment by counting elements with an equal value within the band."""
    length_diff = len(longer) - len(shorter)
    slack = (band - length_diff) // 2
    positions = np.arange(len(longer))
    # Truncate each hash to pack it with its position. Collisions only add matches, so the bound still holds.
    shorter_keys = np.sort(
        (shorter.astype(np.int64) & 2**31 - 1) << 32 | positions[: len(shorter)]
    )
    longer_keys = (longer.astype(np.int64) & 2**31 - 1) << 32 | positions
    return np.count_nonzero(
        shorter_keys.searchsorted(longer_keys - length_diff - slack)
        < shorter_keys.searchsorted(longer_keys + slack, "right")
    )
