"""Tests for toxicity scoring, using made-up words in place of real abusive language."""

import random
import zlib
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagelake.llm import toxicity
from pagelake.llm.jobs import toxicity_scores
from pagelake.llm.segments import ExtremeValueDistribution, find_maximal_segments
from pagelake.llm.toxicity import ToxicityModel, Training, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_prose,
)
from tests.llm.plain_toxicity import ReferenceModel, best_segments

INSULTS = ["grxblat", "zzwomp", "qwurgle"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    texts = [
        f"{make_prose(n)} {' '.join(rng.sample(INSULTS, 2 * (n % 5 == 0)))}"
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (999, 1),
        (0, 1),
    ]
    return make_documents_df(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)


@settings(deadline=None)
@given(
    st.lists(st.integers(-4, 4), max_size=25), st.lists(st.integers(-4, 4), max_size=5)
)
def test_single_pass_finds_all_maximal_segments(first, second):
    scores = first + second
    bounds = [0, len(first), len(first + second)]
    expected = best_segments(scores, *bounds[:2]) + best_segments(scores, *bounds[1:])
    assert (
        find_maximal_segments(np.array(scores, np.int64), np.array(bounds)).tolist()
        == expected
    )


def test_extreme_value_distribution_predicts_false_positive_rate():
    rng = np.random.default_rng(0)
    length = 500
    num_texts = 4_000
    text_ids = np.repeat(np.arange(num_texts), rng.poisson(0.01 * length, num_texts))
    scores = rng.exponential(2.0, len(text_ids))
    surprisal = ExtremeValueDistribution.fit(scores, length * num_texts).surprise(
        scores, length
    )
    assert len(set(text_ids[surprisal >= -np.log(0.05)])) / num_texts == pytest.approx(
        0.05, abs=0.012
    )


def test_finds_all_toxic_passages_in_long_text_and_none_in_clean_texts(spark, examples):
    first = "GRXBLAT, you zzwomp"
    second = "qwurgles and grxblatting"
    long_text = " ".join(
        [make_prose(-1, 200), first, make_prose(-2, 400), second, make_prose(-3, 200)]
    )
    documents_df = make_documents_df(spark, [long_text, *EDGE_CASE_TEXTS])
    result = collect_by_id(score_toxicity(documents_df, ToxicityModel.fit(*examples)))
    toxic_row = result.pop(0)
    assert [
        long_text[passage.start : passage.end] for passage in toxic_row.passages
    ] == [first, second]
    assert toxic_row.score > 0.9
    assert all(row.passages == [] and 0 <= row.score < 0.1 for row in result.values())


@pytest.mark.parametrize(("max_rows", "learned_from"), [(40, 40), (1_000, 300)])
def test_training_set_size_is_limited_only_by_max_rows(
    examples, max_rows, learned_from
):
    documents_df, labels_df = examples
    with patch.object(
        toxicity, "_logistic_curve", wraps=toxicity._logistic_curve
    ) as calibration_spy:
        ToxicityModel.fit(
            documents_df, labels_df.filter("doc_id < 300"), Training(max_rows=max_rows)
        )
    assert [len(call.args[1]) for call in calibration_spy.call_args_list] == [
        learned_from
    ]


def test_job_matches_reference_model(spark, tmp_path):
    rng = random.Random(1)
    toxic_words = [word + suffix for word in INSULTS for suffix in ("", "s", "ing")]
    texts = [
        (
            " ".join(
                [
                    *rng.sample(toxic_words, n % 3),
                    make_prose(n, lines=3),
                    rng.choice(toxic_words),
                ]
            )
            if n % 4 == 0
            else make_prose(n, lines=3)
        )
        for n in range(400)
    ]
    # Add label noise and leave some documents unlabelled.
    labels = {n: (n % 4 == 0) != (n % 37 == 0) for n in range(380)}
    texts += [None, "", "qwurgled"]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.createDataFrame(
        [(n, int(is_toxic)) for n, is_toxic in labels.items()], LABEL_SCHEMA
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    train_ids = (n for n in labels if zlib.crc32(str(n).encode()) % 5)
    model = ReferenceModel([(texts[n], labels[n]) for n in train_ids], Training())
    for doc_id, row in collect_by_id(toxicity_scores(spark, str(tmp_path))).items():
        spans, score = model.judge(texts[doc_id])
        assert (row.passages, row.score) == (
            ",".join(spans),
            pytest.approx(score, abs=1e-3),
        )
    assert model.judge(texts[0])[1] > 0.5 > model.judge(texts[1])[1]


def test_model_trained_without_labels_flags_no_documents(examples):
    documents_df, labels_df = examples
    scores_df = score_toxicity(
        documents_df, ToxicityModel.fit(documents_df, labels_df.limit(0))
    )
    assert scores_df.agg(F.max("score")).first()[0] < 0.5


def test_precision_and_recall_on_held_out_documents(spark, large_sample_dir):
    result = collect_by_id(toxicity_scores(spark, large_sample_dir))
    assert all(
        r.held_out == (zlib.crc32(str(n).encode()) % 5 == 0) for n, r in result.items()
    )
    labels = pq.read_table(f"{large_sample_dir}/labels.parquet").to_pylist()
    held_out = [label for label in labels if result[label["doc_id"]].held_out]
    toxic_ids = {label["doc_id"] for label in held_out if label["toxic"]}
    flagged_ids = {
        label["doc_id"] for label in held_out if result[label["doc_id"]].predicted
    }
    assert len(toxic_ids & flagged_ids) >= max(
        0.95 * len(flagged_ids), 0.9 * len(toxic_ids)
    )
    # Some low-quality texts are still labelled toxic although they no longer contain abusive words.
    high_quality_toxic_ids = toxic_ids & {
        label["doc_id"] for label in held_out if label["quality"]
    }
    assert len(high_quality_toxic_ids & flagged_ids) >= 0.95 * len(
        high_quality_toxic_ids
    )


def test_held_out_labels_do_not_leak_into_scores(spark, examples, tmp_path):
    documents_df, labels_df = examples
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_df = labels_df.withColumn(
        "toxic", F.abs(F.col("toxic") - is_held_out.cast("int"))
    )
    results = []
    for name, df in (("given", labels_df), ("flipped", flipped_df)):
        documents_df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        df.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        results.append(collect_by_id(toxicity_scores(spark, f"{tmp_path}/{name}")))
    assert results[0] == results[1]
