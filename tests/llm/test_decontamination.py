from collections import defaultdict
from hashlib import sha256
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagelake.llm import decontamination
from pagelake.llm.decontamination import (
    PhraseSearch,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from pagelake.llm.fm_index import END_SYMBOL, FMIndex, build_suffix_array
from pagelake.llm.jobs import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_words,
    reference_words,
    make_prose,
)
from tests.support.metrics import measured

BENCHMARK_SCHEMA = "item_id bigint, text string"
symbols = st.sampled_from([1, 2, 3, 300, 70_000])


def reference_hits(texts, items):
    """Return each document's word count, matched word count and matching benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = reference_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    result = {}
    for doc_id, text in texts.items():
        words = reference_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        result[doc_id] = (
            len(words),
            len(hit_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return result


@settings(deadline=None)
@given(st.lists(symbols, max_size=30), st.integers(1, 40))
def test_suffix_array_sorts_repetitive_sequences(pattern, repeats):
    sequence = pattern * repeats + [END_SYMBOL]
    expected = sorted(range(len(sequence)), key=lambda start: sequence[start:])
    assert build_suffix_array(np.array(sequence)).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(symbols, max_size=150), st.lists(st.lists(symbols, min_size=1, max_size=4))
)
def test_index_finds_every_occurrence(sequence, phrases):
    queries = np.array(
        [(phrase + [END_SYMBOL] * 3)[:4] for phrase in phrases], np.int32
    ).reshape(-1, 4)
    assert sorted(zip(*FMIndex(np.array(sequence, np.int32)).find(queries))) == [
        (phrase_id, start)
        for phrase_id, phrase in enumerate(phrases)
        for start in range(len(sequence))
        if sequence[start : start + len(phrase)] == phrase
    ]


def test_sample_matches_reference_search(spark, sample_dir, sample_texts):
    items = [
        row.values()
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, ids) in reference_hits(sample_texts, items).items()
    }
    result = collect_by_id(benchmark_contamination(spark, sample_dir))
    assert {doc_id: row[1:6] for doc_id, row in result.items()} == expected
    assert any(row.contaminated for row in result.values())


@pytest.mark.parametrize(
    "search", [PhraseSearch(), PhraseSearch(shard_bytes=99, block_bytes=200)]
)
def test_edge_cases_match_reference_for_any_block_and_shard_size(spark, search):
    words = make_words("item", 16)
    full_text = " ".join(words)
    head = " ".join(words[:11])
    tail = " ".join(words[5:])
    items = [
        (2, head),
        (10, tail),
        (3, "two, WORDS"),
        (4, None),
        (5, "?!"),
        (None, "one"),
    ]
    items += [(2, head), (6, head), (7, "again " * 12)]
    halves = [" ".join(words[:8]), " ".join(words[8:])]
    texts = [
        *EDGE_CASE_TEXTS,
        *halves,
        full_text,
        full_text,
        f"{make_prose(0)} {full_text.replace(' ', ' - ')} one",
    ]
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA).coalesce(1)
    result = collect_by_id(
        find_contamination(make_documents_df(spark, texts), benchmark, search)
    )
    actual = {
        doc_id: (row.n_words, row.n_hit, row.item_ids) for doc_id, row in result.items()
    }
    assert actual == reference_hits(dict(enumerate(texts)), items)
    assert len(result[len(texts) - 1].spans) == 1


def test_benchmark_is_not_collected_to_driver(spark, monkeypatch):
    items = [(n, make_prose(f"item {n}", lines=2)) for n in range(4)]
    texts = [f"{make_prose(n)} {text}" for n, text in items] + [make_prose("clean")]
    documents = make_documents_df(spark, texts)
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    original_collect = type(benchmark).collect
    collected_rows = []

    def spy_collect(df):
        collected_rows.extend(result := original_collect(df))
        return result

    with monkeypatch.context() as patches:
        patches.setattr(type(benchmark), "collect", spy_collect)
        for method in ("toLocalIterator", "toArrow", "toPandas"):
            patches.setattr(
                type(benchmark), method, lambda *_: pytest.fail("Rows left Spark.")
            )
        result = find_contamination(documents, benchmark)
    assert all(isinstance(value, int) for row in collected_rows for value in row)
    actual = {
        n: (row.n_words, row.n_hit, row.item_ids)
        for n, row in collect_by_id(result).items()
    }
    assert actual == reference_hits(dict(enumerate(texts)), items)


def test_long_item_and_common_phrase_do_not_skew_blocks(spark):
    common_phrase = " ".join(make_words("common", 10))
    items = [(-1, make_prose("long", lines=200))] * 2 + [
        (n, common_phrase) for n in range(400)
    ]
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA).coalesce(1)
    search = PhraseSearch(block_bytes=10_000)
    sizes = [len(block.items) for block in decontamination._blocks(benchmark, search)]
    assert sum(sizes) == 200 * 12 - 9 + 400
    assert max(sizes) < sum(sizes) / 4


def test_multi_block_search_scans_corpus_once_and_builds_one_index_per_shard(
    spark, sample_dir, sample_texts, tmp_path
):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{sample_dir}/benchmark.parquet")
    items = benchmark.collect()
    block_bytes = sum(len(item.text.encode()) for item in items) // 6 + 1
    search = PhraseSearch(shard_bytes=2**19, pass_bytes=2**20, block_bytes=block_bytes)

    result = find_contamination(documents, benchmark, search)
    with measured(spark, tmp_path) as metrics:
        actual = {
            n: (row.n_words, row.n_hit, row.item_ids)
            for n, row in collect_by_id(result).items()
        }
    assert actual == reference_hits(sample_texts, items)
    assert result.inputFiles() == documents.inputFiles()
    assert (metrics.total["rows_read"], metrics.total["rows_shuffled"]) == (
        len(sample_texts),
        0,
    )

    blocks = decontamination._blocks(benchmark, search)
    texts = pa.array([make_prose(0)] * 3)
    with patch.object(decontamination, "FMIndex", wraps=FMIndex) as index_spy:
        decontamination._search_phrases(blocks, len(make_prose(0).encode()), texts)
    assert (len(list(blocks)), index_spy.call_count) == (6, 3)


@pytest.mark.parametrize("scheme", ["file", "viewfs"])
def test_blocks_are_read_from_any_shared_filesystem(
    spark, monkeypatch, tmp_path, scheme
):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.blocks.link./shared", tmp_path.as_uri())
    shared_uri = f"file:{tmp_path}" if scheme == "file" else "viewfs://blocks/shared"
    monkeypatch.setattr(
        "pagelake.workspace.shared_folder", lambda _: f"{shared_uri}/a b#c"
    )
    benchmark = spark.createDataFrame([(1, make_prose(1))], BENCHMARK_SCHEMA).coalesce(
        1
    )
    documents = make_documents_df(spark, [make_prose(0), make_prose(1)])
    monkeypatch.setattr(
        type(benchmark), "toArrow", lambda _: pytest.fail("Rows left Spark.")
    )
    assert set(collect_by_id(drop_contaminated(documents, benchmark))) == {0}


def test_removes_contaminated_spans_or_drops_documents(spark):
    item = " ".join(make_words("item", 14))
    documents = make_documents_df(
        spark, [f"Ünïcode ({item}) and {item}", make_prose(1), None]
    )
    benchmark = spark.createDataFrame([(1, item)], BENCHMARK_SCHEMA).coalesce(1)
    cleaned = collect_by_id(remove_contaminated_spans(documents, benchmark))
    assert [cleaned[doc_id].text for doc_id in range(3)] == [
        "Ünïcode () and ",
        make_prose(1),
        None,
    ]
    assert set(collect_by_id(drop_contaminated(documents, benchmark))) == {1, 2}
    assert drop_contaminated(documents, benchmark.limit(0)).count() == 3
