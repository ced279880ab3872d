import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagelake.llm import mixing
from pagelake.llm.jobs import source_mix
from pagelake.llm.mixing import Mixture, mix_sources, poisson_cdf
from tests.llm.corpus import SCHEMA
from tests.llm.plain_mixing import reference_mix


@pytest.fixture(scope="module")
def skewed(spark):
    """Ten-character documents skewed by source: 60% web, 20% null, 10% books and 10% spam."""
    bucket = F.col("id") % 10
    source = (
        F.when(bucket < 6, "web").when(bucket == 6, "books").when(bucket == 7, "spam")
    )
    text = F.lpad("id", 10, "x")
    return (
        spark.range(20_000).select("id", text, source).toDF("doc_id", "text", "source")
    )


@pytest.mark.parametrize("mean", [0.001, 0.5, 3.0, 800.0, 1e6])
def test_poisson_cdf_matches_cumulative_pmf(mean):
    min_count, cdf = poisson_cdf(mean)
    counts = range(min_count, min_count + len(cdf))
    pmf = [math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in counts]
    assert cdf == pytest.approx(np.cumsum(pmf), abs=1e-7)


def test_poisson_sampling_matches_source_weights(skewed):
    mixed = mix_sources(
        skewed, Mixture({"web": 2, "books": 2, None: 1, "absent": 7}, epochs=1.5)
    )
    rows = mixed.collect()
    expected = {"web": 12_000, "books": 12_000, None: 6_000}
    assert Counter(row.source for row in rows) == pytest.approx(expected, rel=0.04)
    counts = Counter(row.doc_id for row in rows)
    book_counts = [counts[doc_id] for doc_id in range(6, 20_000, 10)]
    assert (np.mean(book_counts), np.var(book_counts)) == pytest.approx((6, 6), rel=0.1)
    assert all(row.copy < row.n_copies == counts[row.doc_id] for row in rows)
    assert len({(row.doc_id, row.copy) for row in rows}) == len(rows)


def test_order_is_random_and_depends_only_on_seed(skewed, settings):
    def collect_doc_ids(documents, seed=0):
        return [
            row.doc_id for row in mix_sources(documents, Mixture(seed=seed)).collect()
        ]

    baseline = collect_doc_ids(skewed)
    settings({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_doc_ids(skewed.repartition(5))
        == baseline
        != collect_doc_ids(skewed, seed=1)
    )
    assert abs(np.corrcoef(baseline, range(len(baseline)))[0, 1]) < 0.03


def test_splitting_upsampled_copies_across_tasks_preserves_output(spark, monkeypatch):
    documents = spark.createDataFrame(
        [(1, "a", "tiny"), (2, "b" * 999, "large")], SCHEMA
    )
    baseline = mix_sources(documents, Mixture(size_exponent=0, epochs=8)).collect()
    monkeypatch.setattr(mixing, "COPIES_PER_TASK", 100)
    assert (
        mix_sources(documents, Mixture(size_exponent=0, epochs=8)).collect() == baseline
    )
    assert len(baseline) == pytest.approx(4_004, rel=0.05)


def test_order_is_deterministic_for_rows_differing_only_in_extra_column(spark):
    def collect_extras(extras):
        rows = [(1, "same", "web", extra) for extra in extras]
        documents = spark.createDataFrame(rows, f"{SCHEMA}, extra int").coalesce(1)
        return [
            row.extra for row in mix_sources(documents, Mixture(epochs=9)).collect()
        ]

    assert collect_extras(range(6)) == collect_extras(reversed(range(6))) != []


def test_empty_weights_return_no_rows_and_negative_weight_raises(skewed):
    assert mix_sources(skewed, Mixture({})).isEmpty()
    with pytest.raises(ValueError):
        Mixture({"web": -1})


def test_sample_preserves_approximate_size_and_texts(spark, sample_dir, sample_texts):
    rows = source_mix(spark, sample_dir).collect()
    assert len(rows) == pytest.approx(len(sample_texts), rel=0.1)
    assert all(row.text == sample_texts[row.doc_id] for row in rows)


def test_sample_matches_reference_rows_and_order(spark, sample_dir):
    columns = ["doc_id", "text", "source"]
    input_rows = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=columns
    ).to_pylist()
    mixed = source_mix(spark, sample_dir).select(*columns, "copy").collect()
    assert mixed == reference_mix([tuple(row.values()) for row in input_rows])
