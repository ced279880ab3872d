"""Test every operator against nulls, duplicate rows, column name collisions and empty tables."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from pagelake.llm.decontamination import find_contamination
from pagelake.llm.licenses import scan_licenses
from pagelake.llm.line_dedup import remove_repeated_chunks
from pagelake.llm.mixing import Mixture, mix_sources
from pagelake.llm.near_duplicates import near_duplicate_groups
from pagelake.llm.quality import clean_lines
from pagelake.llm.secret_scan import find_secrets
from pagelake.llm.sharding import assign_shards
from pagelake.llm.token_counts import count_tokens
from pagelake.llm.toxicity import ToxicityModel, score_toxicity
from pagelake.workspace import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA

# Names of the operators' intermediate and output columns.
INTERNAL_COLUMNS = [
    "key",
    "row",
    "seed",
    "size",
    "start",
    "hash",
    "node",
    "owner",
    "toxic",
    "a.b",
    "a`b",
]
INTERNAL_COLUMNS += ["id", "range", "origin", "carried_0", "order_0"]
RESULT_COLUMNS = [
    "N_WORDS",
    "kept",
    "score",
    "spans",
    "item_ids",
    "secrets",
    "removed_spans",
    "copy",
]
RESULT_COLUMNS += ["row_number", "Shard", "slot"]

NAMES = (
    "licenses lines toxicity tokens benchmark secrets quality near mix shards".split()
)


@pytest.fixture(scope="module")
def odd(spark):
    documents_df = spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA).coalesce(1)
    return materialize(
        documents_df.select(
            "*", *(F.lit("mine").alias(n) for n in INTERNAL_COLUMNS + RESULT_COLUMNS)
        )
    )


@pytest.fixture(scope="module")
def operators(byte_counter):
    def fit_and_score_toxicity(df):
        labels_df = df.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
        return score_toxicity(df, ToxicityModel.fit(df, labels_df))

    def find_self_contamination(df):
        return find_contamination(df, df.selectExpr("doc_id AS item_id", "text"))

    return {
        "licenses": scan_licenses,
        "lines": remove_repeated_chunks,
        "toxicity": fit_and_score_toxicity,
        "tokens": partial(count_tokens, counter=byte_counter),
        "benchmark": find_self_contamination,
        "secrets": partial(find_secrets, repository="doc_id", owner="source"),
        "quality": clean_lines,
        "near": near_duplicate_groups,
        "mix": partial(mix_sources, mixture=Mixture(size_exponent=1, epochs=20)),
        "shards": assign_shards,
    }


@pytest.mark.parametrize("name", NAMES)
def test_preserves_all_rows_and_passthrough_columns(odd, operators, name):
    result_df = operators[name](odd)
    rows = [row for row in result_df.collect() if name != "mix" or row["copy"] == 0]
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, *_ in EDGE_CASE_ROWS
    )
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    if name != "near":
        assert {row[column] for row in rows for column in INTERNAL_COLUMNS} == {"mine"}
        assert Counter((r.doc_id, r.text, r.source) for r in rows) == Counter(
            EDGE_CASE_ROWS
        )


@pytest.mark.parametrize("name", NAMES)
def test_empty_input_returns_no_rows(odd, operators, name):
    assert operators[name](materialize(odd.limit(0))).collect() == []
