import math
import re
import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.llm.jobs import shuffled_shards
from pagelake.llm.sharding import (
    FeistelPermutation,
    Sharding,
    assign_shards,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, SCHEMA, make_documents_df
from tests.llm.spark_hash import pack_int32, spark_hash
from tests.support.tables import assert_same_rows


def reference_cycle_walk(index, size, seed=0):
    """Apply the Feistel network until the output is below ``size`` and return every output."""
    height = math.isqrt(size - 1) + 1
    width, outputs = -(-size // height), []
    while not outputs or index >= size:
        for round_key in range(1, 9):
            row, column = divmod(index, width)
            index = (
                column * height
                + (row + spark_hash(seed, pack_int32(round_key), column)) % height
            )
        outputs.append(index)
    return outputs


def get_shard_assignments(rows):
    return sorted((row.slot, row.shard) for row in rows)


def test_permutations_match_reference_and_are_invertible(spark):
    def make_round_trip_df(size):
        permutation = FeistelPermutation(size, seed=size)
        df = spark.range(min(size, 500), numPartitions=1)
        df = df.withColumn("position", permutation.forward(F.col("id")))
        return df.select(F.lit(size), "*", permutation.backward(F.col("position")))

    sizes = [1, 2, 3, 10, 16, 17, 21, 26, 31, 37, 401, 10**13 + 1]
    walks = {
        (size, n): reference_cycle_walk(n, size, size)
        for size in sizes
        for n in range(min(size, 500))
    }
    assert max(map(len, walks.values())) > 2
    assert all({walks[s, n][-1] for n in range(s)} == set(range(s)) for s in sizes[:-1])
    expected = [
        (size, index, outputs[-1], index) for (size, index), outputs in walks.items()
    ]
    assert_same_rows(reduce(DataFrame.union, map(make_round_trip_df, sizes)), expected)


def test_sample_matches_reference_without_python_udfs(
    spark, sample_dir, sample_texts, capsys
):
    expected = []
    for row_number, (doc_id, text) in enumerate(sorted(sample_texts.items())):
        slot, shard = divmod(reference_cycle_walk(row_number, len(sample_texts))[-1], 8)
        size = len(text.encode()) + 1
        checksum = zlib.crc32(text.encode())
        expected.append((doc_id, size, checksum, "rows", shard, slot, None, row_number))
    result_df = shuffled_shards(spark, sample_dir)
    assert_same_rows(result_df, expected)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_assignment_of_edge_cases_and_ties_is_independent_of_partitioning(
    spark, as_on_a_cluster
):
    rows = EDGE_CASE_ROWS + [(200, "tied", source) for source in (None, "a", "b", "c")]
    documents_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "map(1, source) AS extra"
    )
    first, second = (
        assign_shards(input_df, Sharding(shards=3)).collect()
        for input_df in (
            documents_df.coalesce(1),
            documents_df.repartition(5).withColumn("slot", F.rand()),
        )
    )
    assert_same_rows(first, second)
    assert get_shard_assignments(first) == [
        divmod(position, 3) for position in range(len(rows))
    ]
    ids = [row.doc_id for row in sorted(first, key=lambda row: row.row_number)]
    assert ids == sorted(ids[:-2]) + [None, None]


def test_duplicate_rows_do_not_skew_partitions_and_new_seed_reshuffles(
    spark, as_on_a_cluster
):
    size, sharding = 24_001, Sharding()
    documents_df = spark.range(size, numPartitions=16).selectExpr(
        "id % 2 * id doc_id", "'' text"
    )
    rows = assign_shards(documents_df, sharding).withColumns(
        {
            "file": F.spark_partition_id(),
            "found": sharding.row_at(F.col("shard"), F.col("slot"), size),
            "next_epoch": Sharding(seed=1).place_of(F.col("row_number"), size)["slot"],
        }
    )
    rows = rows.collect()
    assert get_shard_assignments(rows) == [
        divmod(position, 8) for position in range(size)
    ]
    assert max(Counter(row.file for row in rows).values()) < size / 3
    assert all(row.found == row.row_number for row in rows)
    orderings = [(row.row_number, row.slot, row.next_epoch) for row in rows]
    assert np.abs(np.corrcoef(orderings, rowvar=False) - np.eye(3)).max() < 0.03


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    texts = EDGE_CASE_TEXTS + [f"text {i}" for i in range(21)]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    sharding = Sharding(shards=2, rows_per_file=6)
    manifest = shuffled_shards(
        spark, str(tmp_path), sharding, f"{tmp_path}/out"
    ).collect()
    encoded_texts = [
        ((text or "").encode(), doc_id) for doc_id, text in enumerate(texts)
    ]
    assert sorted(row[:3] for row in manifest) == [
        (n, len(b) + 1, zlib.crc32(b)) for b, n in encoded_texts
    ]
    for shard, num_rows in enumerate((16, 15)):
        tables = [
            pq.read_table(f)
            for f in sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        ]
        assert [len(table) for table in tables] == [6, 6, num_rows - 12]
        assert [slot for table in tables for slot in table["slot"].to_pylist()] == list(
            range(num_rows)
        )


def test_writes_empty_table_and_rejects_zero_shards(spark, tmp_path):
    assert write_shards(make_documents_df(spark, []), f"{tmp_path}/out").collect() == []
    with pytest.raises(ValueError, match="Invalid sharding"):
        Sharding(shards=0)
