"""NumPy and Arrow helpers for code that runs on executors.

Ragged lists are stored as one flat array plus an array of offsets, ``bounds``: list ``i`` is the
slice from ``bounds[i]`` to ``bounds[i + 1]``.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets: a prefix sum starting at 0."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def local_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of each element within its list."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts, sizes) + local_indices(sizes_to_bounds(sizes))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers or booleans."""
    return np.diff(sizes_to_bounds(values)[bounds])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def rolling_hashes(hashes: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` elements starting at each position, truncated at list ends."""
    positions = np.arange(len(hashes)) + parent_indices(bounds) * (width - 1)
    length = len(hashes) + len(bounds) * (width - 1)
    padded = np.zeros(length + width, np.uint64)
    padded[positions] = hashes
    window_hashes = padded[:length].copy()
    for offset in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[offset : offset + length]
    return mix64(window_hashes[positions])


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each slice ``[start, end)`` in constant time using polynomial prefix hashes."""
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), base)) for base in (GOLDEN_RATIO_64, inverse)
    )
    prefix_hashes = np.insert(np.cumsum(hashes * powers), 0, 0)
    return mix64((prefix_hashes[ends] - prefix_hashes[starts]) * inverse_powers[starts])


def build_list_array(
    owner: np.ndarray, num_lists: int, values: pa.Array | np.ndarray
) -> pa.Array:
    """Group values into ``num_lists`` Arrow lists by parent index. ``owner`` must be sorted."""
    offsets = np.searchsorted(owner, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = sizes_to_bounds(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - int(self._before[-1])

    def look_up(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        block_indices = positions >> 6
        blocks = self._blocks[block_indices]
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        return blocks & mask != 0, self._before[block_indices] + np.bitwise_count(
            blocks & (mask - 1)
        )

    def look_up_one(self, position: int) -> tuple[bool, int]:
        """Scalar version of :meth:`look_up` that avoids NumPy call overhead."""
        block = self._blocks.item(position >> 6)
        mask = 1 << (position & 63)
        return (
            block & mask != 0,
            self._before.item(position >> 6) + (block & (mask - 1)).bit_count(),
        )
