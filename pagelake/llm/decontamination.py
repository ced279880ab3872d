"""Detect benchmark contamination in a training corpus using one FM-index per corpus shard.

Each task splits its input documents into shards and indexes each shard once, with a shard-local
vocabulary. Spark materializes the benchmark phrases in blocks, which the task loads one at a time
to query those indexes. Regardless of benchmark size, the corpus is scanned once and is never
shuffled or replicated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.llm.arrays import (
    sizes_to_bounds,
    build_list_array,
    parent_indices,
    concat_ranges,
    run_start_mask,
    build_struct_array,
)
from pagelake.llm.documents import (
    FieldArrays,
    remove_spans,
    apply_preserving_columns,
    slices,
    make_text_udf,
    with_struct_fields,
)
from pagelake.llm.fm_index import END_SYMBOL, FMIndex
from pagelake.llm.words import ALPHANUMERIC, SPAN_FIELDS, Pieces, TextBatch
from pagelake.workspace import TaskTable, store_for_tasks

_MATCH_SCHEMA = (
    f"n_words bigint, spans array<struct<{SPAN_FIELDS}>>, item_ids array<string>"
)

# A separator symbol between documents prevents matches across document boundaries.
_GAP_SYMBOL = END_SYMBOL + 1
_FIRST_WORD_SYMBOL = _GAP_SYMBOL + 1


@dataclass(frozen=True)
class PhraseSearch:
    """Match window size and per-task memory settings for the phrase search."""

    window: int = 10
    # Bytes of text per index. Building an index takes about 30x this much memory.
    shard_bytes: int = 2 * 2**20
    # Bytes of text per pass over all blocks. Its indexes stay in memory, at about 5x this size.
    pass_bytes: int = 16 * 2**20
    # Bytes of benchmark text per phrase block. A task loads one block at a time.
    block_bytes: int = 4 * 2**20


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: PhraseSearch = PhraseSearch()
) -> DataFrame:
    """Annotate each document with the spans that match ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters and digits, with A-Z lowercased. An item's phrases are its word
    n-grams of length ``config.window``, or the whole item if it is shorter. Adds ``n_words``;
    ``spans``, the phrase matches, merged where overlapping or adjacent; ``n_hit``, the number of
    words in those spans; the distinct ``item_ids`` as sorted strings; and ``contaminated``.

    Documents and items without words never match. Items with a null id are searched but omitted
    from ``item_ids``, and duplicate ids are listed once.
    """
    search_fn = partial(_search_phrases, _blocks(benchmark, config), config.shard_bytes)
    matches_df = with_struct_fields(
        documents, make_text_udf(search_fn, _MATCH_SCHEMA, config.pass_bytes)("text")
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return matches_df.withColumns(
        {
            "item_ids": F.sort_array(F.array_compact(F.array_distinct("item_ids"))),
            "n_hit": n_hit,
            "contaminated": F.size("spans") > 0,
        }
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, config: PhraseSearch = PhraseSearch()
) -> DataFrame:
    """Run :func:`find_contamination` and remove the matched spans from ``text``."""
    matches_df = find_contamination(documents, benchmark, config)
    return matches_df.withColumn(
        "text", remove_spans(F.col("text"), F.col("spans"), "string")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: PhraseSearch = PhraseSearch()
) -> DataFrame:
    """Drop documents containing a benchmark phrase, since nearby text often leaks the answer."""

    def filter_uncontaminated(rows: DataFrame) -> DataFrame:
        return find_contamination(rows, benchmark, config).filter("NOT contaminated")

    return apply_preserving_columns(documents, filter_uncontaminated)


@dataclass(frozen=True)
class _EncodedPhrases:
    """A block's distinct phrases, dictionary-encoded as rows of symbols, and their source items."""

    vocabulary: pa.Array
    symbols: np.ndarray
    lengths: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, rows: pa.Table, window: int) -> Self:
        phrases = rows["phrase"].combine_chunks()
        ids = rows["item_ids"].combine_chunks()
        words = phrases.flatten().dictionary_encode()
        items = ids.flatten().dictionary_encode()
        lengths = pc.list_value_length(phrases).to_numpy()
        symbols = np.full((len(lengths), window), END_SYMBOL, np.int32, order="F")
        symbols[np.arange(window) < lengths[:, None]] = (
            words.indices.to_numpy() + _FIRST_WORD_SYMBOL
        )
        return cls(
            vocabulary=words.dictionary.cast(pa.large_binary()),
            symbols=symbols,
            lengths=lengths,
            item_bounds=sizes_to_bounds(pc.list_value_length(ids).to_numpy()),
            items=items.indices.to_numpy(),
            item_ids=items.dictionary.cast(pa.string()),
        )

    def items_in(
        self, text: np.ndarray, phrase: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the distinct (text index, item id) pairs for the given phrase matches."""
        text, phrase = np.unique([text, phrase], axis=1)
        starts = self.item_bounds[phrase]
        counts = self.item_bounds[phrase + 1] - starts
        items = self.items[concat_ranges(starts, counts)]
        text, item = np.unique([np.repeat(text, counts), items], axis=1)
        return text, self.item_ids.take(item)


class _PhraseBlocks:
    """Materialized tables of ``phrase`` and ``item_ids``, which a task loads one at a time."""

    def __init__(self, tables: list[TaskTable], window: int):
        self._tables = tables
        self._window = window
        self._held: dict[TaskTable, _EncodedPhrases] = {}

    def __iter__(self) -> Iterator[_EncodedPhrases]:
        """Yield each block, reversing the order on every pass to reuse the cached block."""
        self._tables.reverse()
        for table in self._tables:
            if table not in self._held:
                self._held = {
                    table: _EncodedPhrases.of(pq.read_table(table.path()), self._window)
                }
            yield self._held[table]


def _blocks(benchmark: DataFrame, config: PhraseSearch) -> _PhraseBlocks:
    """Partition the benchmark phrases into blocks, each covering about ``block_bytes`` of text.

    Rows are hash-partitioned on (phrase, item id), so neither a long item nor a phrase shared by
    many items skews the block sizes.
    """
    total_bytes = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    block_id = F.pmod(
        F.xxhash64("phrase", "item_id"),
        F.lit(math.ceil(total_bytes / config.block_bytes)),
    )
    phrases_df = (
        _extract_benchmark_phrases(benchmark, config.window)
        .groupBy(block_id.alias("block"), "phrase")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    return _PhraseBlocks(store_for_tasks(phrases_df, F.col("block")), config.window)


def _extract_benchmark_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """Explode each item into one row per phrase, with ``item_id`` and the word array ``phrase``."""
    tokenize_udf = make_text_udf(_words, "words array<binary>")
    items_df = benchmark.select(F.col("item_id").cast("string"), "text")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    phrases = F.transform(starts, lambda start: F.slice("words", start, window))
    return (
        with_struct_fields(items_df, tokenize_udf("text"))
        .filter(F.size("words") > 0)
        .select("item_id", F.explode(phrases).alias("phrase"))
    )


def _words(batch: pa.Array) -> FieldArrays:
    words = TextBatch.of(batch, lower=True).words(ALPHANUMERIC)
    return {
        "words": build_list_array(
            parent_indices(words.bounds), len(batch), words.values().cast(pa.binary())
        )
    }


def _search_phrases(
    blocks: _PhraseBlocks, shard_bytes: int, texts: pa.Array
) -> FieldArrays:
    shards = [_IndexShard(texts[row_slice]) for row_slice in slices(texts, shard_bytes)]
    for phrases in blocks:
        for shard in shards:
            shard.search(phrases)
    matches = pa.concat_arrays([shard.found() for shard in shards])
    return {field.name: matches.field(field.name) for field in matches.type}


class _IndexShard:
    """An FM-index over one shard of texts, with the matches accumulated so far."""

    def __init__(self, texts: pa.Array):
        self._words = TextBatch.of(texts, lower=True).words(ALPHANUMERIC)
        encoded = self._words.values().dictionary_encode()
        ends = self._words.bounds[1:]
        self._vocabulary = encoded.dictionary
        self._index = FMIndex(
            np.insert(
                encoded.indices.to_numpy() + _FIRST_WORD_SYMBOL, ends, _GAP_SYMBOL
            )
        )
        self._gaps = ends + np.arange(len(ends))
        # Length of the longest matched phrase starting at each word.
        self._longest = np.zeros(len(encoded), np.int32)
        self._item_texts = [np.empty(0, np.int64)]
        self._item_ids = [pa.array([], pa.string())]

    def search(self, phrases: _EncodedPhrases) -> None:
        """Record matches for a block's phrases, skipping any with out-of-vocabulary words."""
        shard_word_ids = pc.index_in(phrases.vocabulary, self._vocabulary).fill_null(
            _GAP_SYMBOL - _FIRST_WORD_SYMBOL
        )
        symbol_map = np.append(
            [END_SYMBOL, _GAP_SYMBOL], shard_word_ids.to_numpy() + _FIRST_WORD_SYMBOL
        )
        candidates = np.arange(len(phrases.symbols))
        for column in phrases.symbols.T:
            candidates = candidates[symbol_map[column[candidates]] != _GAP_SYMBOL]
        candidate_idx, starts = self._index.find(
            symbol_map[phrases.symbols[candidates]]
        )
        phrase_idx = candidates[candidate_idx]
        text_idx = np.searchsorted(self._gaps, starts)
        np.maximum.at(self._longest, starts - text_idx, phrases.lengths[phrase_idx])
        item_text_idx, item_ids = phrases.items_in(text_idx, phrase_idx)
        self._item_texts.append(item_text_idx)
        self._item_ids.append(item_ids)

    def found(self) -> pa.Array:
        """Return one :data:`_MATCH_SCHEMA` struct per text."""
        words = self._words
        num_texts = len(self._gaps)
        match_starts = np.flatnonzero(self._longest)
        starts, ends = _merged(
            words, match_starts, match_starts + self._longest[match_starts]
        )
        text_idx = np.concatenate(self._item_texts)
        order = np.argsort(text_idx)
        return build_struct_array(
            n_words=words.counts,
            spans=build_list_array(
                words.text_of(starts),
                num_texts,
                build_struct_array(**words.spans(starts, ends)),
            ),
            item_ids=build_list_array(
                text_idx[order], num_texts, pa.concat_arrays(self._item_ids).take(order)
            ),
        )


def _merged(
    words: Pieces, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word ranges within each text. ``starts`` must be sorted."""
    running_max_end = np.maximum.accumulate(ends)
    is_span_start = run_start_mask(words.text_of(starts)) | (
        starts > np.roll(running_max_end, 1)
    )
    return starts[is_span_start], running_max_end[np.roll(is_span_start, -1)]
