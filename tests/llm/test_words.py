from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pagelake.llm.arrays import RankBitVector, rolling_hashes
from pagelake.llm.documents import slices
from pagelake.llm.words import ALPHANUMERIC, NON_SPACE, TextBatch
from tests.llm.corpus import reference_words, split_on_whitespace, find_word_matches

batches = st.lists(
    st.none() | st.text("aB1é€\U0001f600\x00 \n\t.-", max_size=40), max_size=6
)
no_deadline = settings(deadline=None)


def read(texts, lower=False):
    """Build a TextBatch from a sliced Arrow array to exercise a non-zero buffer offset."""
    return TextBatch.of(pa.array(["before", *texts, "after"], pa.string())[1:-1], lower)


def split_by_bounds(segments):
    values = [value.decode() for value in segments.values().to_pylist()]
    return [values[start:end] for start, end in pairwise(segments.bounds)]


@no_deadline
@given(batches)
def test_words_and_lines_match_python_reference(texts):
    assert split_by_bounds(read(texts).words(NON_SPACE)) == [
        split_on_whitespace(text) for text in texts
    ]
    assert split_by_bounds(read(texts, True).words(ALPHANUMERIC)) == [
        reference_words(text) for text in texts
    ]
    assert split_by_bounds(read(texts).lines()) == [
        (text or "").split("\n") for text in texts
    ]


@no_deadline
@given(batches)
def test_spans_use_code_point_offsets(texts):
    words = read(texts).words(ALPHANUMERIC)
    indices = np.arange(len(words.starts))
    spans = words.spans(indices, indices + 1)
    expected = [match.span() for text in texts for match in find_word_matches(text)]
    assert list(zip(spans["start"], spans["end"])) == expected


@no_deadline
@given(batches, batches)
def test_line_hashes_are_stable_and_collision_free_across_batches(first, second):
    pairs = set()
    for lines in (read(first).lines(), read(second + first).lines()):
        pairs |= set(zip(lines.values().to_pylist(), lines.hashes().tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


def test_hash_depends_on_block_order():
    a, b, c = "a" * 8, "b" * 8, "c" * 8
    assert len(set(read([a + b + c, a + c + b, b + a + c]).lines().hashes())) == 3


def test_rolling_hashes_do_not_cross_text_boundaries():
    words = read(["a b", "c a b", "a b c"]).words(NON_SPACE)
    hashes = rolling_hashes(words.hashes(), words.bounds, 3)
    assert hashes[0] == hashes[3] != hashes[5]


@no_deadline
@given(st.lists(st.booleans(), max_size=200))
def test_rank_bit_vector_counts_set_bits_before_each_index(bits):
    bit_vector = RankBitVector(np.array(bits, bool))
    expected = list(zip([*bits, False], accumulate(bits, initial=0)))
    assert list(zip(*bit_vector.look_up(np.arange(len(bits) + 1)))) == expected
    assert [bit_vector.look_up_one(index) for index in range(len(bits) + 1)] == expected


def test_slices_cover_a_batch_and_never_split_a_text():
    texts = pa.array(["aa", None, "b" * 50, "c", "", "dddd", "eeee", "ffff"])
    chunks = [texts[row_slice].to_pylist() for row_slice in slices(texts, 8)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(sum(len(text or "") for text in chunk[1:]) <= 8 for chunk in chunks)
