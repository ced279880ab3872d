"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

The vocabulary is stored as a byte trie. When the next byte has no matching edge, a failure link
points to the node for the suffix left after popping the longest matching pieces, so matching never
backtracks. This is LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (EMNLP 2021), with
each list of failure pops reduced to its length.
"""

import json
import os
from collections.abc import Iterable
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame

from pagelake.llm.arrays import RankBitVector, segment_sums
from pagelake.llm.documents import FieldArrays, make_text_udf, with_struct_fields
from pagelake.llm.words import NON_SPACE, TextBatch

DEFAULT_VOCABULARY = "piece_bpe_32k.model"

# Trie roots for word-initial and continuation pieces, and the sentinel for no failure link.
_OPENING, _CONTINUING, _NOWHERE = 0, 1, -1
_NUM_ROOTS = 2
# Below this many words, a vectorized step is slower than a plain Python loop.
_MIN_VECTORIZED_BATCH = 32


class WordPieceCounter:
    """A longest-match automaton for counting tokens. Uses about 80 bytes per trie node."""

    def __init__(
        self, initial_pieces: Iterable[bytes], continuation_pieces: Iterable[bytes]
    ):
        """Build the trie and its failure links.

        An empty initial piece lets a word start with a continuation piece, at the cost of one
        extra token.
        """
        pieces = {(_OPENING, piece) for piece in initial_pieces}
        pieces |= {(_CONTINUING, piece) for piece in continuation_pieces if piece}
        prefixes = {
            (root, piece[: i + 1]) for root, piece in pieces for i in range(len(piece))
        }
        # In breadth-first order, the n-th edge of the trie leads to the n-th node after the roots.
        nodes = [(_OPENING, b""), (_CONTINUING, b"")]
        nodes += sorted(prefixes, key=lambda node: (len(node[1]), node))
        node_ids = {node: node_id for node_id, node in enumerate(nodes)}
        transitions = {
            (node_ids[root, prefix[:-1]], prefix[-1]): node_ids[root, prefix]
            for root, prefix in prefixes
        }

        failure_links = [_NOWHERE] * len(nodes)
        pop_counts = [0] * len(nodes)
        for node, (root, prefix) in enumerate(nodes):
            if (root, prefix) in pieces:
                failure_links[node], pop_counts[node] = _CONTINUING, 1
            elif prefix:
                parent = node_ids[root, prefix[:-1]]
                fallback = failure_links[parent]
                n_popped = pop_counts[parent]
                while (
                    fallback != _NOWHERE and (fallback, prefix[-1]) not in transitions
                ):
                    fallback, n_popped = (
                        failure_links[fallback],
                        n_popped + pop_counts[fallback],
                    )
                if fallback != _NOWHERE:
                    failure_links[node], pop_counts[node] = (
                        transitions[fallback, prefix[-1]],
                        n_popped,
                    )

        edges = np.zeros(256 * len(nodes), bool)
        edges[[256 * parent + byte for parent, byte in transitions]] = True
        self._edges = RankBitVector(edges)
        self._links = np.array(failure_links)
        self._pops = np.array(pop_counts)

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a SentencePiece ``.model``, a WordPiece ``.json``, or a list with ``##`` prefixes.

        Defaults to :data:`DEFAULT_VOCABULARY` in ``$TOKENIZER_DIR``. Only the vocabulary is used,
        so counts reflect greedy matching rather than the model's own merge rules.
        """
        vocab_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        if vocab_path.suffix == ".model":
            pieces = _load_sentencepiece_vocabulary(vocab_path)
            initial_pieces = [piece[1:] for piece in pieces if piece.startswith(b" ")]
            return cls(
                initial_pieces,
                [piece for piece in pieces if not piece.startswith(b" ")],
            )
        content = vocab_path.read_text(encoding="utf-8")
        pieces, prefix = filter(None, content.split("\n")), "##"
        if vocab_path.suffix == ".json":
            model = json.loads(content)["model"]
            if model.get("type") != "WordPiece":
                raise ValueError(f"{vocab_path} does not hold a WordPiece model")
            pieces, prefix = model["vocab"], model["continuing_subword_prefix"]
        initial_pieces, continuation_pieces = [], []
        for piece in pieces:
            initial_pieces.append(piece.encode())
            if piece.startswith(prefix):
                continuation_pieces.append(piece.removeprefix(prefix).encode())
        return cls(initial_pieces, continuation_pieces)

    def counts(self, text: Column | str) -> Column:
        """Return a struct of ``n_words``, ``n_tokens`` and ``n_unknown`` (untokenizable words)."""
        return make_text_udf(
            self._count, "n_words bigint, n_tokens bigint, n_unknown bigint"
        )(text)

    def _count(self, batch: pa.Array) -> FieldArrays:
        words = TextBatch.of(batch).words(NON_SPACE)
        encoded_words = words.values().dictionary_encode()
        token_counts = self._lengths(TextBatch.of(encoded_words.dictionary))[
            encoded_words.indices.to_numpy()
        ]
        return {
            "n_words": words.counts,
            "n_tokens": segment_sums(np.maximum(token_counts, 1), words.bounds),
            "n_unknown": segment_sums(token_counts == 0, words.bounds),
        }

    def _lengths(self, words: TextBatch) -> np.ndarray:
        """Return each word's token count, or 0 if it cannot be tokenized. Vectorized over words."""
        data = np.frombuffer(words.data + b"\0", np.uint8)
        offsets = words.bounds[:-1]
        ends = words.bounds[1:]
        word_ids = np.arange(len(offsets))
        nodes = np.full(len(word_ids), _OPENING)
        n_popped = 0 * word_ids
        token_counts = 0 * word_ids
        while len(word_ids) >= _MIN_VECTORIZED_BATCH:
            has_edge, edge = self._edges.look_up(256 * nodes + data[offsets])
            can_advance = has_edge & (offsets < ends)
            n_popped = n_popped + self._pops[nodes] * ~can_advance
            nodes = np.where(can_advance, edge + _NUM_ROOTS, self._links[nodes])
            offsets = offsets + can_advance
            is_complete = (offsets == ends) & (nodes == _CONTINUING)
            token_counts[word_ids[is_complete]] = n_popped[is_complete]
            active = np.flatnonzero(~is_complete & (nodes != _NOWHERE))
            word_ids = word_ids[active]
            nodes = nodes[active]
            n_popped = n_popped[active]
            offsets, ends = offsets[active], ends[active]
        for word_id, node, count, offset, end in np.c_[
            word_ids, nodes, n_popped, offsets, ends
        ].tolist():
            token_counts[word_id] = self._finish(words.data[offset:end], node, count)
        return token_counts

    def _finish(self, suffix: bytes, node: int, n_popped: int) -> int:
        offset = 0
        while node != _NOWHERE:
            if offset < len(suffix):
                has_edge, edge = self._edges.look_up_one(256 * node + suffix[offset])
                if has_edge:
                    node, offset = edge + _NUM_ROOTS, offset + 1
                    continue
            elif node == _CONTINUING:
                return n_popped
            node, n_popped = self._links.item(node), n_popped + self._pops.item(node)
        return 0


def count_tokens(documents: DataFrame, counter: WordPieceCounter) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns. Does not shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized
    counts as a single unknown token. Null and empty texts have zero words and tokens.
    """
    return with_struct_fields(documents, counter.counts("text"))


def _load_sentencepiece_vocabulary(model_path: Path) -> list[bytes]:
    """Return all non-special pieces as bytes. Word-initial pieces start with a space."""
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    pieces = []
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            pieces.append(bytes([int(piece.strip("<>"), 16)]))
        elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
            pieces.append(piece.replace("▁", " ").encode())
    return pieces
