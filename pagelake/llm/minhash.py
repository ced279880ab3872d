"""MinHash LSH bands and odd sketches of word shingles, and similarity checks built on them.

An odd sketch compresses a document's MinHash samples into a bitmap, where each sample flips one
bit. Shared samples cancel in the XOR of two sketches, so its population count estimates how many
differ, and is most precise for highly similar documents. See Mitzenmacher, Pagh and Pham,
"Efficient Estimation for High Similarities using Odd Sketches" (WWW 2014).

A fixed sample size introduces sampling error for long texts. These therefore get a second odd
sketch, ``parities``, which covers every shingle and grows with the text.
"""

import hashlib
import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pagelake.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    build_list_array,
    mix64,
    parent_indices,
    local_indices,
    rolling_hashes,
    run_start_mask,
    segment_sums,
)
from pagelake.llm.documents import FieldArrays, make_text_udf
from pagelake.llm.words import NON_SPACE, TextBatch

_SIGNATURE_SCHEMA = (
    "size bigint, fingerprint binary, buckets array<bigint>, sketch array<bigint>, "
    "parities array<bigint>"
)

# A sketch rejects a pair only if it is this many standard deviations beyond the threshold.
_NUM_STD_DEVS = 6
# Minimum bits per shingle, so that the differing shingles of near-duplicates rarely cancel out.
_PARITIES_PER_SHINGLE = 2


@dataclass(frozen=True)
class Similarity:
    """The similarity threshold and search parameters for near-duplicate detection."""

    shingle_words: int = 5
    # Minimum Jaccard similarity of two shingle sets, as a percentage.
    min_percent: int = 80
    band_rows: int = 6
    # Probability that a pair exactly at the threshold shares no band. Determines the band count.
    miss_probability: float = 1e-6
    # How many of a set's smallest hashes go into its sketch, and the sketch size in 64-bit words.
    samples: int = 512
    sketch_words: int = 16

    @property
    def bands(self) -> int:
        """The number of bands that keeps the false negative rate within ``miss_probability``."""
        band_miss_rate = 1 - (self.min_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_probability, band_miss_rate))
            if band_miss_rate
            else 1
        )

    def signature(self, text: Column) -> Column:
        """Compute a shingle set's ``size``, 128-bit ``fingerprint``, ``buckets`` and sketches."""
        return make_text_udf(partial(_compute_signatures, self), _SIGNATURE_SCHEMA)(
            text
        )

    def shingles(self, text: Column) -> Column:
        """Return the distinct hashes of a text's shingles."""

        def hash_shingles(batch: pa.Array) -> FieldArrays:
            hashes, bounds = _compute_shingle_sets(batch, self.shingle_words)
            return {
                "shingles": build_list_array(
                    parent_indices(bounds), len(batch), hashes.view(np.int64)
                )
            }

        return make_text_udf(hash_shingles, "shingles array<bigint>")(text)["shingles"]

    def sketch_columns(self, prefix: str) -> list[Column]:
        """Flatten ``size`` and ``sketch`` into prefixed scalar columns for one side of a join.

        Indexing into the array would make the join condition too long for the JVM to compile.
        """
        words = (
            F.expr(f"sketch[{n}] AS {prefix}_{n}") for n in range(self.sketch_words)
        )
        return [F.expr(f"double(size) AS {prefix}_size"), *words]

    def sketches_agree(self, left: str, right: str) -> Column:
        """Check whether the :meth:`sketch_columns` of two sides could belong to near-duplicates.

        The set sizes give the minimum number of shingles such a pair shares. The larger set's
        sample contains the fewest of them, and those are also in the other sample. This bounds the
        number of differing samples, and the bound is guaranteed for fully sampled sets. Bit
        collisions only lower the count, so they never cause a pair to be rejected.
        """
        sizes = F.col(f"{left}_size"), F.col(f"{right}_size")
        min_overlap = (
            (sizes[0] + sizes[1]) * self.min_percent / (100 + self.min_percent)
        )
        sample_sizes = [F.least(size, F.lit(self.samples)) for size in sizes]
        min_shared_samples = _sample_count_lower_bound(
            min_overlap, F.greatest(*sizes), self.samples, self.min_percent / 100
        )
        popcounts = (
            f"bit_count({left}_{n} ^ {right}_{n})" for n in range(self.sketch_words)
        )
        hamming_distance = F.expr(" + ".join(popcounts))
        return (min_overlap <= F.least(*sizes)) & (
            hamming_distance
            <= sample_sizes[0] + sample_sizes[1] - 2 * min_shared_samples
        )

    def parities_agree(self, left: Column, right: Column, total_size: Column) -> Column:
        """Check whether two ``parities`` could belong to near-duplicates.

        ``total_size`` is the sum of the two set sizes. The longer sketch is XOR-folded to the length
        of the shorter. Each differing bit then implies a shingle unique to one text, so there are
        no false negatives. The check passes if either text is too short to have parities.
        """
        num_words = F.least(F.size(left), F.size(right))

        def add_popcount(acc: Column, word_index: Column) -> Column:
            def xor_fold(initial: Column, parities: Column) -> Column:
                indices = F.sequence(word_index, F.size(parities) - 1, num_words)
                return F.aggregate(
                    indices, initial, lambda bits, n: bits.bitwiseXOR(parities[n])
                )

            return acc + F.bit_count(
                xor_fold(xor_fold(F.lit(0).cast("bigint"), left), right)
            )

        hamming_distance = F.aggregate(
            F.sequence(F.lit(0), num_words - 1), F.lit(0).cast("bigint"), add_popcount
        )
        is_close = (100 + self.min_percent) * hamming_distance <= (
            100 - self.min_percent
        ) * total_size
        return F.when(num_words > 0, is_close).otherwise(True)

    def texts_agree(self, left: Column, right: Column) -> Column:
        """Check whether the exact Jaccard similarity of two texts meets the threshold."""
        return make_text_udf(partial(_compare_pairs, self), "linked boolean")(
            left, right
        )["linked"]


def _sample_count_lower_bound(
    overlap: Column, size: Column, samples: int, min_fraction: float
) -> Column:
    """Return a lower bound on the number of shared shingles in a sample, which is hypergeometric.

    Uses the worst-case variance, given that at least ``min_fraction`` of the shingles are shared.
    """
    fraction = max(min_fraction, 0.5)
    variance = samples * fraction * (1 - fraction) * (1 - samples / size)
    # At small variances the tail is heavier than a normal distribution's, hence the added constant.
    lower_bound = samples * overlap / size - _NUM_STD_DEVS * F.sqrt(variance + 1)
    return F.when(size <= samples, overlap).otherwise(lower_bound)


def _compute_shingle_sets(batch: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and their segment bounds."""
    words = TextBatch.of(batch, lower=True).words(NON_SPACE)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    is_shingle = local_indices(words.bounds) < np.repeat(counts, words.counts)
    hashes = rolling_hashes(words.hashes(), words.bounds, width)[is_shingle]
    bounds = sizes_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = run_start_mask(hashes)
    is_first[bounds[:-1][counts > 0]] = True
    return hashes[is_first], sizes_to_bounds(segment_sums(is_first, bounds))


def _compute_signatures(similarity: Similarity, batch: pa.Array) -> FieldArrays:
    hashes, bounds = _compute_shingle_sets(batch, similarity.shingle_words)
    non_empty = np.flatnonzero(np.diff(bounds))
    fingerprints = [
        hashlib.blake2b(hashes[start:end], digest_size=16).digest()
        for start, end in pairwise(bounds.tolist())
    ]

    def to_list_array(rows: np.ndarray) -> pa.Array:
        return build_list_array(
            np.repeat(non_empty, rows.shape[1]), len(batch), rows.ravel().view(np.int64)
        )

    return {
        "size": np.diff(bounds),
        "fingerprint": pa.array(fingerprints, pa.binary()),
        "buckets": to_list_array(
            _compute_band_hashes(hashes, bounds[non_empty], similarity)
        ),
        "sketch": to_list_array(
            _compute_odd_sketches(hashes, bounds, similarity)[non_empty]
        ),
        "parities": _compute_parities(hashes, bounds, similarity),
    }


def _compute_band_hashes(
    hashes: np.ndarray, starts: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Compute the LSH band hashes of each shingle set.

    The input hashes are already random, so multiplying by an odd number suffices as a permutation.
    """
    num_permutations = similarity.bands * similarity.band_rows
    multipliers = (
        mix64(
            np.arange(1, num_permutations + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).astype(np.uint32)
        | 1
    )
    hashes32 = hashes.astype(np.uint32)
    permuted = np.empty_like(hashes32)
    bands = np.tile(np.arange(similarity.bands, dtype=np.uint64), (len(starts), 1))
    for i, multiplier in enumerate(multipliers):
        min_hashes = np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), starts
        )
        band = i // similarity.band_rows
        bands[:, band] = bands[:, band] * GOLDEN_RATIO_64 + min_hashes
    return bands


def _compute_odd_sketches(
    hashes: np.ndarray, bounds: np.ndarray, similarity: Similarity
) -> np.ndarray:
    is_sample = local_indices(bounds) < similarity.samples
    samples = hashes[is_sample]
    text_indices = parent_indices(bounds)[is_sample]
    sketches = np.zeros((len(bounds) - 1, similarity.sketch_words), np.uint64)
    word_indices = ((samples >> 6) % similarity.sketch_words).view(np.int64)
    np.bitwise_xor.at(
        sketches, (text_indices, word_indices), np.uint64(1) << (samples & 63)
    )
    return sketches


def _compute_parities(
    hashes: np.ndarray, bounds: np.ndarray, similarity: Similarity
) -> pa.Array:
    """Compute a parity sketch for each set that could match a set larger than the sample size.

    The number of 64-bit words in each sketch is a power of two.
    """
    sizes = np.diff(bounds)
    is_long = 100 * sizes > similarity.min_percent * similarity.samples
    exponents = np.ceil(np.log2(np.maximum(sizes * _PARITIES_PER_SHINGLE / 64, 1)))
    num_words = is_long << exponents.astype(np.int64)
    word_bounds = sizes_to_bounds(num_words)
    hashes = hashes[np.repeat(is_long, sizes)]
    text_indices = parent_indices(sizes_to_bounds(sizes * is_long))
    parities = np.zeros(word_bounds[-1], np.uint64)
    word_indices = word_bounds[text_indices] + (
        (hashes >> 6).view(np.int64) & (num_words[text_indices] - 1)
    )
    np.bitwise_xor.at(parities, word_indices, np.uint64(1) << (hashes & 63))
    return build_list_array(
        parent_indices(word_bounds), len(sizes), parities.view(np.int64)
    )


def _compare_pairs(
    similarity: Similarity, left: pa.Array, right: pa.Array
) -> FieldArrays:
    hashes, bounds = _compute_shingle_sets(
        pa.concat_arrays([left, right]), similarity.shingle_words
    )
    shingle_sets = np.split(hashes, bounds[1:-1])
    matches = []
    for left_set, right_set in zip(
        shingle_sets[: len(left)], shingle_sets[len(left) :]
    ):
        overlap = len(np.intersect1d(left_set, right_set, assume_unique=True))
        union_size = len(left_set) + len(right_set) - overlap
        matches.append(
            overlap > 0 and 100 * overlap >= similarity.min_percent * union_size
        )
    return {"linked": pa.array(matches, pa.bool_())}
