"""Single-pass reference for line deduplication. Stores every passage in full, without anchors."""

from itertools import pairwise

from tests.llm.corpus import split_on_whitespace

HASH_MODULUS = 2**64
# The increment and the two multipliers of the SplitMix64 generator.
STEP = 0x9E3779B97F4A7C15
FIRST = 0xBF58476D1CE4E5B9
SECOND = 0x94D049BB133111EB


def scrambled(value):
    value %= HASH_MODULUS
    for shift, multiplier in ((30, FIRST), (27, SECOND), (31, 1)):
        value = (value ^ value >> shift) * multiplier % HASH_MODULUS
    return value


def line_hash(line):
    data = line.encode()
    salts = {0: len(data) + 1} | {offset: -offset for offset in range(8, len(data), 8)}
    blocks = (
        int.from_bytes(data[offset : offset + 8], "little") + salt * STEP
        for offset, salt in salts.items()
    )
    return sum(map(scrambled, blocks))


def find_spans_between_boundaries(lines, word_counts):
    pair_hashes = [
        scrambled(a * STEP + b) for a, b in pairwise([*map(line_hash, lines), 0])
    ]
    boundaries = [
        i
        for i in range(2, len(lines) - 1)
        if pair_hashes[i - 1] > pair_hashes[i] < pair_hashes[i + 1]
    ]
    spans = pairwise([0, *boundaries, len(lines)])
    return {
        (start, end)
        for start, end in spans
        if end - start > 1 and sum(word_counts[start:end]) >= 8
    }


def iter_passages(word_counts):
    for start in filter(word_counts.__getitem__, range(len(word_counts))):
        candidate_ends = (
            end
            for end in range(start + 1, len(word_counts) + 1)
            if sum(word_counts[start:end]) >= 50
        )
        if end := next(candidate_ends, None):
            yield start, end


def reference_dedup(texts):
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, duplicate_indices = tuple(text.split("\n")), set()
        word_counts = [len(split_on_whitespace(line)) for line in lines]
        backward_passages = (
            (len(lines) - b, len(lines) - a)
            for a, b in iter_passages(word_counts[::-1])
        )
        for start, end in sorted(
            {
                *find_spans_between_boundaries(lines, word_counts),
                *iter_passages(word_counts),
                *backward_passages,
            }
        ):
            if lines[start:end] in seen:
                duplicate_indices.update(range(start, end))
            seen.add(lines[start:end])
        result[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
    return result
