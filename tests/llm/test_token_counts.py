import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from pagelake.llm.jobs import token_counts
from pagelake.llm.token_counts import (
    DEFAULT_VOCABULARY,
    WordPieceCounter,
    _load_sentencepiece_vocabulary,
    count_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_prose,
    split_on_whitespace,
)

piece_sets = st.sets(st.text("abé", max_size=4).map(str.encode), max_size=14)


def count_greedy_pieces(word, initial_pieces, continuation_pieces):
    """Count pieces by brute-force longest-prefix matching. Return 0 if the word cannot be split."""
    count = 0
    while word:
        pieces, min_length = (continuation_pieces, 1) if count else (initial_pieces, 0)
        match_lengths = [
            n for n in range(min_length, min(len(word), 50) + 1) if word[:n] in pieces
        ]
        if not match_lengths:
            return 0
        word, count = word[match_lengths[-1] :], count + 1
    return count


def reference_counts(text, initial_pieces, continuation_pieces):
    counts = [
        count_greedy_pieces(word.encode(), initial_pieces, continuation_pieces)
        for word in split_on_whitespace(text)
    ]
    return len(counts), sum(max(count, 1) for count in counts), counts.count(0)


@settings(deadline=None)
@given(
    piece_sets, piece_sets, st.randoms(use_true_random=True), st.sampled_from([3, 300])
)
def test_automaton_matches_greedy_reference(
    initial_pieces, continuation_pieces, rng, n_words
):
    words = ["".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(n_words)]
    counts = WordPieceCounter(initial_pieces, continuation_pieces)._count(
        pa.array(words)
    )
    assert list(zip(*counts.values())) == [
        reference_counts(w, initial_pieces, continuation_pieces) for w in words
    ]


def test_sample_matches_greedy_reference(spark, sample_dir, sample_texts):
    vocabulary = _load_sentencepiece_vocabulary(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    initial_pieces = {p[1:] for p in vocabulary if p.startswith(b" ")}
    continuation_pieces = set(vocabulary)
    assert {
        n: row[1:] for n, row in collect_by_id(token_counts(spark, sample_dir)).items()
    } == {
        doc_id: reference_counts(text, initial_pieces, continuation_pieces)
        for doc_id, text in sample_texts.items()
    }


@pytest.mark.parametrize("name", ["tokenizer.json", "vocab.txt"])
def test_counts_match_wordpiece_tokenizer(spark, tmp_path, name):
    vocabulary = "[UNK] ka kalo lo mi ne ü ##ka ##lo ##lomi ##mi ##ne ##su ##t ##a ##é ##.".split()
    token_ids = {piece: token_id for token_id, piece in enumerate(vocabulary)}
    tokenizer = Tokenizer(models.WordPiece(token_ids, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "vocab.txt").write_text("\n".join(vocabulary) + "\n", encoding="utf-8")
    texts = [make_prose(seed, lines=40) for seed in range(5)] + ["##ka ## kalomi"]
    counter = WordPieceCounter.load(str(tmp_path / name))
    result = collect_by_id(count_tokens(make_documents_df(spark, texts), counter))
    for doc_id, encoding in enumerate(tokenizer.encode_batch(texts)):
        row = result[doc_id]
        assert (row.n_tokens, row.n_unknown) == (
            len(encoding.ids),
            encoding.ids.count(0),
        )


def test_edge_case_texts_are_counted_without_truncation(spark, byte_counter):
    result = collect_by_id(
        count_tokens(make_documents_df(spark, EDGE_CASE_TEXTS), byte_counter)
    )
    expected = [
        len("".join(split_on_whitespace(text)).encode()) for text in EDGE_CASE_TEXTS
    ]
    assert [
        result[doc_id].n_tokens for doc_id in range(len(EDGE_CASE_TEXTS))
    ] == expected


def test_rejects_bpe_vocabulary():
    with pytest.raises(ValueError):
        WordPieceCounter.load(
            str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        )
