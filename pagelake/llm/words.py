"""Tokenize a batch of texts into words and lines, stored as byte ranges of one UTF-8 buffer.

No Python object is allocated per word, so a pass over the corpus stays vectorized.
"""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from pagelake.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    mix64,
    parent_indices,
    local_indices,
)


def make_byte_mask(chars: str) -> bytes:
    """Build a 256-entry lookup table that flags the given ASCII characters."""
    return bytes(chr(byte) in chars for byte in range(256))


# Two definitions of a word: a run of anything but ASCII whitespace, or a run of letters and digits.
# All non-ASCII characters count as letters.
NON_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))

_CONTINUATION = bytes(0x80 <= byte < 0xC0 for byte in range(256))
_NEWLINE = make_byte_mask("\n")
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBatch:
    """Texts packed into one buffer, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Self:
        """Build a batch from an Arrow array. Nulls become empty; ``lower`` lowercases A-Z only."""
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, values = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = values[bounds[0] : bounds[-1]].to_pybytes() if values else b""
        return cls(data.lower() if lower else data, bounds - bounds[0])

    def words(self, byte_mask: bytes) -> "Pieces":
        """Split each text into words: maximal runs of bytes that match ``byte_mask``."""
        in_word = self._flags(byte_mask)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Pieces(self, starts, ends, np.searchsorted(starts, self.bounds))

    def lines(self) -> "Pieces":
        """Split each text on line feeds. An empty text yields one empty line."""
        newlines = np.flatnonzero(self._flags(_NEWLINE))
        newline_bounds = np.searchsorted(newlines, self.bounds)
        starts = np.insert(newlines + 1, newline_bounds[:-1], self.bounds[:-1])
        ends = np.insert(newlines, newline_bounds[1:], self.bounds[1:])
        return Pieces(
            self, starts, ends, newline_bounds + np.arange(len(newline_bounds))
        )

    def count(
        self, byte_mask: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count the bytes that match ``byte_mask`` in each range of the buffer."""
        positions = np.flatnonzero(self._flags(byte_mask))
        return np.searchsorted(positions, ends) - np.searchsorted(positions, starts)

    def code_points(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the code points in each range of the buffer."""
        return ends - starts - self.count(_CONTINUATION, starts, ends)

    def _flags(self, byte_mask: bytes) -> np.ndarray:
        return np.frombuffer(self.data.translate(byte_mask), bool)


@dataclass(frozen=True)
class Pieces:
    """Ordered tokens (words or lines). Text ``i`` contains tokens ``bounds[i]:bounds[i + 1]``."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def values(self) -> pa.Array:
        """Return the bytes of each token as an Arrow array."""
        offsets = np.append(
            np.stack((self.starts, self.ends), axis=1), len(self.texts.data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.texts.data)]
        with_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each token, or its first ``max_bytes``, stable across batches."""
        data = self.texts.data
        blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
        sizes = (self.ends - self.starts).clip(0, max_bytes)
        heads = blocks[self.starts] & _LOW_BYTES[np.minimum(sizes, 8)]
        hashes = mix64(heads + (sizes + 1).view(np.uint64) * GOLDEN_RATIO_64)

        long_tokens = np.flatnonzero(sizes > 8)
        bounds = sizes_to_bounds((sizes[long_tokens] - 1) // 8)
        token_idx = long_tokens[parent_indices(bounds)]
        offsets = 8 * (local_indices(bounds) + 1)
        tails = blocks[self.starts[token_idx] + offsets]
        tails &= _LOW_BYTES[np.minimum(sizes[token_idx] - offsets, 8)]
        tails -= offsets.view(np.uint64) * GOLDEN_RATIO_64
        hashes[long_tokens] += np.add.reduceat(mix64(tails), bounds[:-1])
        return hashes

    def text_of(self, token_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given tokens."""
        return np.searchsorted(self.bounds, token_idx, side="right") - 1

    def spans(
        self, first_words: np.ndarray, end_words: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the :data:`SPAN_FIELDS` for ranges of batch-wide word indices."""
        text_idx = self.text_of(first_words)
        text_starts = self.texts.bounds[text_idx]
        return {
            "first_word": first_words - self.bounds[text_idx],
            "end_word": end_words - self.bounds[text_idx],
            "start": self.texts.code_points(text_starts, self.starts[first_words]),
            "end": self.texts.code_points(text_starts, self.ends[end_words - 1]),
        }


# A span of text as word offsets and code point offsets. Both are zero-based and end-exclusive.
SPAN_FIELDS = "first_word: bigint, end_word: bigint, start: bigint, end: bigint"
