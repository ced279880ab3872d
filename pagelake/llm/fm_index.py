"""An FM-index over one shard's symbols, with vectorized batch queries.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (FOCS 2000). The
wavelet tree is stored level by level, as in Claude and Navarro, "The Wavelet Matrix" (SPIRE 2012).
"""

import numpy as np

from pagelake.llm.arrays import RankBitVector, concat_ranges, run_start_mask

# Sentinel that ends the indexed sequence and pads short phrases. All other symbols are greater.
END_SYMBOL = 0


class FMIndex:
    """Phrase search index over a sequence of positive integers. The input is not retained."""

    def __init__(self, symbols: np.ndarray, sample_interval: int = 8):
        symbols = np.append(symbols, END_SYMBOL)
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % sample_interval == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._size = len(symbols)

        # Each level partitions the Burrows-Wheeler transform on one bit, least significant first.
        # This is a stable radix sort, so a traversal ends at the symbol's first row plus its rank.
        max_symbol = int(symbols.max())
        bwt = symbols.astype(np.min_scalar_type(max_symbol))[suffix_array - 1]
        self._levels = []
        for level in range(max_symbol.bit_length()):
            bits = bwt & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            bwt = np.concatenate((bwt.compress(~bits), bwt.compress(bits)))

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every match, using backward search.

        Each row of ``phrases`` is one phrase, padded with ``END_SYMBOL``.
        """
        candidates = np.flatnonzero(phrases.max(axis=1) < 2 ** len(self._levels))
        ranges = np.tile([[0], [self._size]], len(candidates))
        for column in phrases.T[::-1]:
            symbols = column[candidates]
            ranges = np.where(
                symbols == END_SYMBOL, ranges, self._step_back(ranges, symbols)
            )
            has_match = ranges[0] < ranges[1]
            candidates = candidates[has_match]
            ranges = ranges[:, has_match]
        counts = ranges[1] - ranges[0]
        return np.repeat(candidates, counts), self._locate(
            concat_ranges(ranges[0], counts)
        )

    def _step_back(
        self, rows: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping: return the sort position of each suffix with a symbol prepended.

        ``symbols`` defaults to the symbol that precedes each row's suffix in the sequence.
        """
        for level, bits in enumerate(self._levels):
            stored_bit, ones_rank = bits.look_up(rows)
            bit = stored_bit if symbols is None else symbols & (1 << level) != 0
            rows = np.where(bit, bits.zeros + ones_rank, rows - ones_rank)
        return rows

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve each row's start position by following the LF mapping to a sampled row."""
        starts = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled, sample_idx = self._sampled.look_up(rows)
            starts[pending[is_sampled]] = self._samples[sample_idx[is_sampled]] + steps
            rows = self._step_back(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return starts


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``END_SYMBOL`` must appear once, at the end.

    The first pass sorts suffixes by the longest prefix that fits in a machine word. Each later
    pass doubles the prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    bits_per_symbol = max(1, int(symbols.max()).bit_length())
    prefix_len = 63 // bits_per_symbol
    padded = np.pad(symbols, (0, prefix_len))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= bits_per_symbol
        keys |= padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    suffixes = positions = np.arange(size)
    while len(suffixes):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        is_group_start = run_start_mask(keys[sort_order])
        suffix_array[positions] = suffixes
        ranks[suffixes] = np.maximum.accumulate(positions * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        suffixes = suffixes[tied]
        positions = positions[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_len]
        prefix_len = 2 * prefix_len
    return suffix_array
