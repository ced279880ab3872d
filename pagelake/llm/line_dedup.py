"""Deduplicate blocks of lines across the corpus using content-defined chunking.

Chunk boundaries are set by the minima of a rolling hash over a document's line hashes. They depend
only on nearby lines, so a shared block produces the same interior chunks wherever it appears.
There are two chunk sizes:

- A small chunk runs from one local minimum to the next.
- A large chunk is built around an *anchor*, the minimum rolling hash within a *passage* (a run of
  lines with at least ``passage_words`` words). It extends as far as that anchor remains the
  minimum, so it contains every passage with that anchor.

Every copy of a passage has the same anchor regardless of line length, so none is missed. Within a
duplicate block, chunks with the same anchor are identical. They differ at the block's edges, and
only there are passages matched individually to extend the match line by line.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.llm.arrays import (
    build_list_array,
    parent_indices,
    local_indices,
    rolling_hashes,
    run_hashes,
    run_start_mask,
    build_struct_array,
)
from pagelake.llm.documents import (
    FieldArrays,
    remove_spans,
    document_key,
    apply_preserving_columns,
    aggregate_for_skew_join,
    make_text_udf,
    join_document_results,
)
from pagelake.llm.words import NON_SPACE, TextBatch
from pagelake.workspace import IterationCheckpointer, freeing_shuffles

_CHUNK_SCHEMA = (
    "chunks array<struct<anchor: bigint, hash: bigint, span: bigint, "
    "passages: struct<hash: array<bigint>, span: array<bigint>>>>"
)
# A span is packed into one integer, with the start in the high bits and the end in the low bits.
# Spark strings are shorter than 2**31 bytes.
_OFFSET_BITS = 31


@dataclass(frozen=True)
class Chunking:
    """Chunking parameters and size thresholds for deduplication."""

    # Rolling hash window for small chunks, in lines.
    window: int = 2
    # A chunk boundary has the minimum hash within this many lines on either side. Small chunks
    # therefore have more than `radius` lines, and 2 * radius + 1 on average.
    radius: int = 1
    # Chunks with fewer words (e.g. closing brackets or greetings) repeat by chance and are always
    # kept. For the same reason, an anchor's hash window spans enough lines to hold this many words.
    min_words: int = 8
    # A duplicate run of lines with at least this many words is guaranteed to be removed in full.
    passage_words: int = 50

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.passage_words:
            raise ValueError("min_words must be from 1 to passage_words")


def remove_repeated_chunks(
    documents: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Remove chunks from ``text`` that are byte-identical to an earlier occurrence in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last, ties broken by a hash of the text), then by
    position. Adds ``removed_spans``, the byte ranges removed from the original text, and
    ``removed_chars``. The remaining lines are joined with newlines, so an exact duplicate becomes
    empty. Null and empty texts are unchanged. Rows with the same id and text count as one document
    and get the same result. The first occurrence of a line is always kept.

    Only hashes are shuffled to find candidates. To handle skew, such as a chunk shared by a third
    of the corpus, chunks are partially aggregated in each task before being counted or compared.
    """
    with freeing_shuffles(documents.sparkSession):
        annotated_df = join_document_results(
            documents, _find_duplicate_spans(documents, chunking)
        )
    spans = F.coalesce("removed_spans", F.array())
    # Remove each chunk with its trailing newline, temporarily appending one to the last line.
    spans_with_newlines = F.transform(
        spans, lambda span: span.withField("end", span["end"] + 1)
    )
    terminated_text = F.concat("text", F.lit("\n")).cast("binary")
    remaining_text = remove_spans(terminated_text, spans_with_newlines, "binary").cast(
        "string"
    )
    text = F.when(F.size(spans) > 0, F.regexp_replace(remaining_text, r"\n\z", ""))
    text = text.otherwise(F.col("text"))
    removed_chars = F.coalesce(F.length("text") - F.length(text), F.lit(0)).cast(
        "bigint"
    )
    return annotated_df.withColumns(
        {"text": text, "removed_spans": spans, "removed_chars": removed_chars}
    )


def drop_repeated_chunks(
    documents: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Apply :func:`remove_repeated_chunks` and drop documents that become blank as a result."""
    has_content = (F.size("removed_spans") == 0) | F.col("text").rlike(r"\S")

    def deduplicate(df: DataFrame) -> DataFrame:
        deduplicated_df = remove_repeated_chunks(df, chunking)
        # The explode blocks filter pushdown, which would compute the text a second time.
        return deduplicated_df.withColumn("text", F.explode(F.array("text"))).filter(
            has_content
        )

    return apply_preserving_columns(documents, deduplicate)


def _find_duplicate_spans(documents: DataFrame, chunking: Chunking) -> DataFrame:
    """Return ``removed_spans`` for each document ``key`` with duplicate spans."""
    texts_df = documents.select(document_key().alias("key"), "text")
    checkpointer = IterationCheckpointer()
    chunk_udf = make_text_udf(partial(_extract_chunks, chunking), _CHUNK_SCHEMA)
    chunks_df = checkpointer.store(
        texts_df.select("key", F.inline(chunk_udf("text")["chunks"]))
    )

    at_edge = (F.min("hash") != F.max("hash")).alias("at_edge")
    anchors_df = aggregate_for_skew_join(
        chunks_df, "anchor", F.count("*").alias("places"), at_edge
    )
    shared_chunks_df = checkpointer.store(
        chunks_df.join(anchors_df.filter("places > 1"), "anchor").selectExpr(
            "key", "hash", "span", "if(at_edge, passages, NULL) AS passages"
        )
    )
    occurrences_df = checkpointer.store(_with_first_occurrence(shared_chunks_df))
    # Later copies of a chunk are removed in full, so only the first needs passage-level matching.
    passages = F.arrays_zip(
        *(F.col("passages")[name].alias(name) for name in ("hash", "span"))
    )
    edge_passages_df = _with_first_occurrence(
        occurrences_df.filter("is_first").select("key", F.inline(passages))
    )
    duplicates_df = (
        occurrences_df.drop("passages")
        .unionByName(edge_passages_df)
        .filter("NOT is_first")
    )
    # Span tables grow with the corpus but compress well. The merge hints stop Spark from
    # broadcasting them based on file size, so the plan is the same at any scale.
    candidates_df = checkpointer.store(_select_spans_to_compare(duplicates_df)).hint(
        "merge"
    )
    return checkpointer.store(_confirmed(candidates_df, texts_df)).hint("merge")


def _with_first_occurrence(spans_df: DataFrame) -> DataFrame:
    """Add ``first``, the key and span of each hash's first occurrence, and an ``is_first`` flag."""
    occurrence = F.struct("key", "span")
    first_df = aggregate_for_skew_join(
        spans_df, "hash", F.min(occurrence).alias("first")
    )
    return spans_df.join(first_df, "hash").withColumn(
        "is_first", occurrence == F.col("first")
    )


def _select_spans_to_compare(duplicates_df: DataFrame) -> DataFrame:
    """Collect ``spans`` by ``key``: a minimal cover of the duplicates, plus its first occurrences.

    No line falls in more than two spans of a cover, so the number of bytes compared is proportional
    to the number removed, regardless of line length.
    """

    @F.arrow_udf("array<int>")
    def find_cover_indices(spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_find_minimal_cover, spans.to_pylist()), pa.list_(pa.int32())
        )

    sorted_duplicates = F.sort_array(F.collect_set(F.struct("span", "first"))).alias(
        "copies"
    )
    covering_duplicates = F.transform("chosen", lambda index: F.get("copies", index))
    return (
        duplicates_df.groupBy("key")
        .agg(sorted_duplicates)
        .withColumn("chosen", find_cover_indices("copies.span"))
        .select("key", F.inline(covering_duplicates))
        .select(F.inline(F.array(F.struct("key", "span"), "first")))
        .groupBy("key")
        .agg(F.collect_set("span").alias("spans"))
    )


def _find_minimal_cover(spans: list[int]) -> list[int]:
    """Return the indices of a minimal subset of the sorted spans that covers the same lines."""
    cover: list[tuple[int, int, int]] = []
    for index, span in enumerate(spans):
        start, end = divmod(span, 2**_OFFSET_BITS)
        if cover and end <= cover[-1][2]:
            continue
        # Each entry stores the first byte that only its span covers.
        if cover and start <= cover[-1][1]:
            cover.pop()
        cover.append((index, max(start, cover[-1][2] + 1 if cover else 0), end))
    return [index for index, _, _ in cover]


def _confirmed(candidates_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return ``removed_spans`` per ``key``: the spans byte-identical to an earlier candidate."""
    span = _unpack_span(F.col("span"))
    content = F.substring("bytes", span["start"] + 1, span["end"] - span["start"])
    originals_df = (
        texts_df.select("key", F.col("text").cast("binary").alias("bytes"))
        .join(candidates_df, "key")
        .select("key", "bytes", F.explode("spans").alias("span"))
        .groupBy(content.alias("content"))
        .agg(F.min(F.struct("key", "span")).alias("first"))
        .groupBy("first.key")
        .agg(F.collect_list("first.span").alias("originals"))
    )
    duplicate_spans = F.sort_array(
        F.array_except("spans", F.coalesce("originals", F.array()))
    )
    return candidates_df.join(originals_df, "key", "left").select(
        "key", F.transform(duplicate_spans, _unpack_span).alias("removed_spans")
    )


def _unpack_span(span: Column) -> Column:
    start = F.shiftright(span, _OFFSET_BITS)
    end = span.bitwiseAND(2**_OFFSET_BITS - 1)
    return F.struct(start.alias("start"), end.alias("end"))


def _extract_chunks(chunking: Chunking, batch: pa.Array) -> FieldArrays:
    lines = _LineBatch(batch)
    text_id_arrays, chunks = zip(
        lines.small_chunks(chunking), lines.large_chunks(chunking)
    )
    text_ids = np.concatenate(text_id_arrays)
    order = np.argsort(text_ids, kind="stable")
    return {
        "chunks": build_list_array(
            text_ids[order], len(batch), pa.concat_arrays(chunks).take(order)
        )
    }


class _LineBatch:
    """The lines of a batch of texts. Runs of lines are half-open ``[start, end)`` index ranges."""

    def __init__(self, batch: pa.Array):
        texts = TextBatch.of(batch)
        self._lines = texts.lines()
        word_starts = texts.words(NON_SPACE).starts
        words_before = np.searchsorted(word_starts, self._lines.starts)
        self._words_before = np.append(words_before, len(word_starts))
        self._hashes = self._lines.hashes()

    def small_chunks(self, chunking: Chunking) -> tuple[np.ndarray, pa.Array]:
        """Return the text index and fields of each small chunk, using its hash as its anchor."""
        is_chunk_start = _flag_chunk_starts(self._hashes, self._lines.bounds, chunking)
        bounds = np.append(np.flatnonzero(is_chunk_start), len(is_chunk_start))
        is_eligible = (np.diff(bounds) > 1) & (
            np.diff(self._words_before[bounds]) >= chunking.min_words
        )
        starts = bounds[:-1][is_eligible]
        ends = bounds[1:][is_eligible]
        fields = self._described(starts, ends)
        empty = starts[:0]
        passages = build_struct_array(
            **dict.fromkeys(fields, build_list_array(empty, len(starts), empty))
        )
        chunks = build_struct_array(anchor=fields["hash"], **fields, passages=passages)
        return self._lines.text_of(starts), chunks

    def large_chunks(self, chunking: Chunking) -> tuple[np.ndarray, pa.Array]:
        """Return the text index and fields of each large chunk built around an anchor."""
        radix = len(self._words_before)
        starts, ends = np.hstack(self._shortest_runs(chunking.passage_words))
        starts, ends = np.divmod(np.unique(starts * radix + ends), radix)
        anchor_indices, anchors = self._anchors(starts, ends, chunking.min_words)

        is_chunk_start = run_start_mask(anchor_indices)
        chunk_ids = np.cumsum(is_chunk_start) - 1
        n_chunks = is_chunk_start.sum()
        fields = self._described(starts, ends).items()
        chunks = build_struct_array(
            anchor=anchors[is_chunk_start],
            **self._described(
                starts[is_chunk_start], ends[np.roll(is_chunk_start, -1)]
            ),
            passages=build_struct_array(
                **{
                    name: build_list_array(chunk_ids, n_chunks, values)
                    for name, values in fields
                }
            ),
        )
        return self._lines.text_of(starts[is_chunk_start]), chunks

    def _anchors(
        self, starts: np.ndarray, ends: np.ndarray, words: int
    ) -> tuple[np.ndarray, ...]:
        """Return the index and value of each run's minimum rolling hash. Ties go to the first."""
        windows, _ = self._shortest_runs(words)
        window_hashes = run_hashes(self._hashes, *windows).view(np.int64)
        order = np.argsort(window_hashes, kind="stable")
        ranks = np.append(np.argsort(order), 0)
        window_ranges = np.searchsorted(windows[0], starts), np.searchsorted(
            windows[1], ends + 1
        )
        min_indices = order[
            np.minimum.reduceat(ranks, np.ravel(window_ranges, order="F"))[::2]
        ]
        return min_indices, window_hashes[min_indices]

    def _shortest_runs(self, words: int) -> tuple[np.ndarray, ...]:
        """Return the shortest runs of lines that contain at least ``words`` words.

        The first array holds the runs starting at each non-blank line; the second holds the runs
        ending at each non-blank line.
        """
        words_before = self._words_before
        bounds = self._lines.bounds
        line_ids = np.flatnonzero(np.diff(words_before) > 0)
        forward_runs = np.stack(
            (line_ids, np.searchsorted(words_before, words_before[line_ids] + words))
        )
        backward_starts = (
            np.searchsorted(words_before, words_before[line_ids + 1] - words, "right")
            - 1
        )
        text_ids = self._lines.text_of(line_ids)
        return tuple(
            runs[:, (runs[0] >= bounds[text_ids]) & (runs[1] <= bounds[text_ids + 1])]
            for runs in (forward_runs, np.stack((backward_starts, line_ids + 1)))
        )

    def _described(self, starts: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
        lines = self._lines
        text_offsets = lines.texts.bounds[lines.text_of(starts)]
        byte_starts = lines.starts[starts] - text_offsets
        byte_ends = lines.ends[ends - 1] - text_offsets
        hashes = run_hashes(self._hashes, starts, ends).view(np.int64)
        return {"hash": hashes, "span": (byte_starts << _OFFSET_BITS) + byte_ends}


def _flag_chunk_starts(
    hashes: np.ndarray, bounds: np.ndarray, chunking: Chunking
) -> np.ndarray:
    window_hashes = rolling_hashes(hashes, bounds, chunking.window)
    position = local_indices(bounds)
    n_lines = np.diff(bounds)[parent_indices(bounds)]
    is_minimum = (position > chunking.radius) & (n_lines - position > chunking.radius)
    for shift in range(1, chunking.radius + 1):
        is_minimum &= (window_hashes < np.roll(window_hashes, shift)) & (
            window_hashes < np.roll(window_hashes, -shift)
        )
    return is_minimum | (position == 0)
