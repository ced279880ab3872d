from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pagelake.files import Folder
from pagelake.sinks.folders import KeyedTable, VersionedTable, append_once, read_loads
from pagelake.sinks.tables import Table, TableColumn
from tests.support.tables import assert_same_rows

NOTES_TABLE = Table(
    "notes",
    (
        TableColumn("id", "int", "The note's number"),
        TableColumn("text", required=False),
    ),
)


@pytest.fixture
def notes(spark):
    """Return input for NOTES_TABLE with reordered columns, a type mismatch and an extra column."""
    return spark.createDataFrame(
        [("a", 1, 0), (None, 2, 0)], "text string, id long, extra int"
    )


@pytest.fixture
def failing(spark):
    """Return a DataFrame whose last task fails after the others have written their partitions."""
    id_or_error = F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error("lost"))
    return spark.range(8, numPartitions=4).select(id_or_error.alias("id"))


def test_append_once_ignores_a_failed_attempt(spark, tmp_path, failing):
    with pytest.raises(PySparkException, match="lost"):
        append_once(spark, str(tmp_path), "load", lambda: failing)
    assert append_once(spark, str(tmp_path), "load", lambda: spark.range(8))
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(n, "load") for n in range(8)])


def test_load_is_committed_atomically_with_a_single_rename(spark, tmp_path):
    def count_committed_rows():
        return read_loads(spark, str(tmp_path), "id bigint").count()

    def build_df():
        return spark.range(40, numPartitions=20)

    with patch.object(Folder, "rename", side_effect=OSError), pytest.raises(OSError):
        append_once(spark, str(tmp_path), "load", build_df)
    assert count_committed_rows() == 0

    with patch.object(
        Folder, "rename", autospec=True, side_effect=Folder.rename
    ) as mock_rename:
        assert append_once(spark, str(tmp_path), "load", build_df)
        assert not append_once(spark, str(tmp_path), "load", pytest.fail)
    assert (mock_rename.call_count, count_committed_rows()) == (1, 40)


@pytest.mark.parametrize("name", ["", "../up", "_hidden", ".hidden", "a b"])
def test_load_name_must_be_path_safe(spark, tmp_path, name):
    with pytest.raises(ValueError, match="letters and digits"):
        append_once(spark, str(tmp_path), name, pytest.fail)


def test_failed_replace_preserves_previous_version(spark, tmp_path, failing):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing)
    assert_same_rows(table.read_or_start(pytest.fail), [(0,), (1,)])
    table.replace(table.read().filter("id = 1"))
    assert_same_rows(VersionedTable(spark, str(tmp_path)).read(), [(1,)])


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    batches = [
        [("a", 2, "first"), ("b", 1, "first")],
        [("a", 1, "late"), ("c", 1, "first")],
        [("b", 1, "same age"), ("c", 2, "newer")],
    ]
    dfs = [
        spark.createDataFrame(rows, "key string, age int, note string")
        for rows in batches
    ]
    table = KeyedTable(
        spark, str(tmp_path), dfs[0].schema, ["key"], ["age"], compact_every=2
    )
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 0):
        table.upsert(dfs[batch_id], batch_id)

    assert_same_rows(
        table.read(), [("a", 2, "first"), ("b", 1, "same age"), ("c", 2, "newer")]
    )
    input_dirs = {Path(file).parent for file in table.read().inputFiles()}
    assert len(input_dirs) == 2
