import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pagelake.llm import line_dedup
from pagelake.llm.arrays import run_hashes
from pagelake.llm.jobs import line_dedup as line_dedup_job
from pagelake.llm.line_dedup import (
    Chunking,
    drop_repeated_chunks,
    remove_repeated_chunks,
)
from pagelake.workspace import materialize
from tests.llm.corpus import (
    SCHEMA,
    collect_by_id,
    make_documents_df,
    make_prose,
    make_sentence,
)
from tests.llm.plain_line_dedup import reference_dedup
from tests.support.metrics import measured


def get_chunk_spans(text, config=Chunking()):
    chunks = line_dedup._extract_chunks(config, pa.array([text]))["chunks"][0].as_py()
    return sorted(divmod(chunk["span"], 2**31) for chunk in chunks)


def collect_texts(df):
    return {doc_id: row.text for doc_id, row in collect_by_id(df).items()}


def test_sample_matches_reference_dedup(spark, sample_dir, sample_texts):
    result = collect_by_id(line_dedup_job(spark, sample_dir))
    expected = reference_dedup(sample_texts)
    assert (
        {doc_id: row.text for doc_id, row in result.items()} == expected != sample_texts
    )
    assert all(
        r.removed_chars == len(sample_texts[n]) - len(r.text) for n, r in result.items()
    )


def test_overlapping_and_edited_excerpts_match_reference_dedup(spark):
    rng = random.Random(0)
    source_lines = [
        make_sentence(n, rng.choice([1, 1, 2, 5, 9, 30])) if n % 7 else ""
        for n in range(400)
    ]

    def make_excerpt():
        start = rng.randrange(len(source_lines))
        lines = source_lines[start : start + rng.randint(1, 40)]
        return [
            rng.choice(source_lines) if rng.random() < 0.05 else line for line in lines
        ]

    texts = [
        "\n".join(make_excerpt() + make_excerpt() * rng.randint(0, 3))
        for _ in range(200)
    ]
    result = remove_repeated_chunks(make_documents_df(spark, texts))
    assert collect_texts(result) == reference_dedup(dict(enumerate(texts)))


@pytest.mark.parametrize("words", [1, 3])
def test_shuffle_size_is_bounded_for_short_lines(spark, settings, tmp_path, words):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [make_prose(seed, 1_500 // words, words) for seed in range(40)] * 2
    documents = materialize(make_documents_df(spark, texts))
    with measured(spark, tmp_path) as metrics:
        result = collect_texts(remove_repeated_chunks(documents))
    assert result == dict(enumerate(texts[:40] + [""] * 40))
    assert metrics.total["bytes_shuffled"] < 6 * len("".join(texts).encode())


def test_chunks_span_multiple_lines_and_cover_the_text():
    text = make_prose("cover", lines=200)
    for radius in (1, 3):
        boundary_only_config = Chunking(radius=radius, passage_words=len(text))
        chunks = [
            text.encode()[a:b] for a, b in get_chunk_spans(text, boundary_only_config)
        ]
        assert b"\n".join(chunks) == text.encode()
        assert min(chunk.count(b"\n") for chunk in chunks) >= radius


def test_duplicate_block_is_found_at_any_offset_and_unique_lines_are_kept(spark):
    block = make_prose("block", lines=60, words=5)
    texts = [
        f"{make_prose(n, lines=n + 1)}\n{block}\n{make_prose(-n - 1)}" for n in range(8)
    ]
    # No text is long enough to form a passage, so only content-defined chunking can find the block.
    boundary_only_config = Chunking(passage_words=max(map(len, texts)))
    result = collect_texts(
        remove_repeated_chunks(make_documents_df(spark, texts), boundary_only_config)
    )
    assert result[0] == texts[0]
    for doc_id in range(1, 8):
        removed = set(texts[doc_id].split("\n")) - set(result[doc_id].split("\n"))
        assert removed <= set(block.split("\n")) and len(removed) >= 50


def test_duplicate_passage_is_fully_removed_for_any_line_wrapping(spark):
    layouts = [[12] * 5, [7] * 8, [26, 25], [3, 60, 2], [20, 0, 20, 0, 11], [12] * 60]
    texts, expected = [], []
    for layout in layouts:
        lines = (
            make_sentence(f"{layout}{n}", words) if words else ""
            for n, words in enumerate(layout)
        )
        passage = "\n".join(lines)
        for offset in range(1, 6):
            before = make_prose(f"{layout}<{offset}", lines=offset)
            after = make_prose(f"{layout}>{offset}")
            texts.append(f"{before}\n{passage}\n{after}")
            expected.append(texts[-1] if offset == 1 else f"{before}\n{after}")
    assert collect_texts(
        remove_repeated_chunks(make_documents_df(spark, texts))
    ) == dict(enumerate(expected))


def test_duplicate_passage_of_short_lines_is_fully_removed(spark):
    texts, expected = [], []
    for lines, words in [(12, 5), (9, 6), (25, 2), (50, 1)]:
        passage = make_prose(f"list {lines}", lines, words)
        for offset in range(1, 6):
            before = make_prose(f"{lines}<{offset}", lines=offset)
            after = make_prose(f"{lines}>{offset}")
            texts.append(f"{before}\n{passage}\n{after}")
            expected.append(texts[-1] if offset == 1 else f"{before}\n{after}")
    assert collect_texts(
        remove_repeated_chunks(make_documents_df(spark, texts))
    ) == dict(enumerate(expected))


def test_long_run_of_repeated_short_line_keeps_only_first_occurrence(spark):
    line = make_sentence("refrain", 2) + "\n"
    texts = [
        f"{make_prose(0)}\n{line * 300}{make_prose(1)}",
        f"{make_prose(2)}\n{line * 40}{make_prose(3)}",
    ]
    assert collect_texts(remove_repeated_chunks(make_documents_df(spark, texts))) == {
        0: f"{make_prose(0)}\n{line}{make_prose(1)}",
        1: f"{make_prose(2)}\n{make_prose(3)}",
    }


def test_duplicate_of_long_document_is_emptied(spark):
    text = "\n".join(
        f"line {n} of a book with ten words in each" for n in range(100_000)
    )
    result = collect_texts(
        remove_repeated_chunks(make_documents_df(spark, [text, text]))
    )
    assert result == {0: text, 1: ""}


def test_run_hashes_are_equal_iff_elements_are_equal():
    rng = np.random.default_rng(0)
    values = rng.choice(rng.integers(2**64, size=3, dtype=np.uint64), 60)
    starts, ends = np.array(list(combinations(range(61), 2))).T
    runs = [values[start:end].tobytes() for start, end in zip(starts, ends)]
    hashes = run_hashes(values, starts, ends).tolist()
    assert len(set(runs)) == len(set(hashes)) == len(set(zip(runs, hashes))) < len(runs)


def test_removes_long_duplicate_line_but_keeps_short_ones(spark):
    paragraph = make_sentence("paragraph", 60)
    greeting = make_sentence("greeting")
    texts = [f"{greeting}\n{make_prose(n)}\n{paragraph}" for n in range(2)] + [
        "}\n}",
        "}\n}",
    ]
    assert collect_texts(
        remove_repeated_chunks(make_documents_df(spark, texts))
    ) == dict(enumerate([texts[0], f"{greeting}\n{make_prose(1)}", "}\n}", "}\n}"]))


def test_hash_collisions_do_not_remove_distinct_text(spark, monkeypatch):
    def make_colliding_hashes(hashes, starts, ends):
        return np.zeros(len(starts), np.uint64)

    monkeypatch.setattr(line_dedup, "run_hashes", make_colliding_hashes)
    result = remove_repeated_chunks(
        make_documents_df(spark, [make_prose(0), make_prose(1), make_prose(0)])
    )
    assert collect_texts(result) == {0: make_prose(0), 1: make_prose(1), 2: ""}


def test_emptied_duplicates_are_dropped_and_null_ids_sort_last(spark):
    expected = [
        (5, make_prose(0), "a"),
        (5, make_prose(0), "a"),
        (7, None, "a"),
        (8, "", None),
    ]
    rows = [(None, make_prose(0), "a"), (6, make_prose(0), "b"), *expected]
    result = drop_repeated_chunks(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, result.collect())) == expected
