from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from pagelake.workspace import (
    IterationCheckpointer,
    drop_intermediates,
    freeing_shuffles,
    materialize,
    materialize_with_metric,
    materialized,
    resolve_output_folder,
    shared_folder,
)


def session_without_checkpoint_folder(master):
    session = MagicMock()
    context = session.sparkContext
    session.conf.get.return_value = context.getCheckpointDir.return_value = None
    context.master = master
    return session


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session_without_checkpoint_folder(master))


def test_local_session_defaults_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_checkpoint_folder("local[2]")
    shared_folder(session)
    (checkpoint_dir,) = session.sparkContext.setCheckpointDir.call_args.args
    assert Path(checkpoint_dir).parent == tmp_path


def test_only_intermediates_are_dropped(spark):
    materialized_df, total = materialize_with_metric(spark.range(5), F.sum("id"))
    output_dir = resolve_output_folder(spark)
    materialized_df.write.parquet(output_dir)
    files = [
        Path(file.removeprefix("file://")) for file in materialized_df.inputFiles()
    ]
    assert total == 10
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )

    drop_intermediates(spark)
    assert not any(file.exists() for file in files)
    assert spark.read.parquet(output_dir).count() == 5


def test_materialized_table_is_deleted_on_context_exit(spark):
    with materialized(spark.range(5)) as materialized_df:
        assert materialized_df.count() == 5
        table_dir = Path(materialized_df.inputFiles()[0].removeprefix("file://")).parent
    assert table_dir.parent.exists() and not table_dir.exists()


def test_checkpointer_deletes_previous_iteration(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.store(spark.range(5))
    first_dir = Path(first_df.inputFiles()[0].removeprefix("file://")).parent
    second_df, total = checkpointer.store_measuring(
        first_df.filter("id > 2"), F.sum("id")
    )
    assert (total, second_df.count(), first_dir.exists()) == (7, 2, False)


def test_shuffle_cleanup_preserves_materialized_rows_and_restores_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with pytest.raises(LookupError), freeing_shuffles(spark):
        assert spark.conf.get(config_key) == "true"
        materialized_df = materialize(spark.range(100).repartition(3))
        raise LookupError
    assert spark.conf.get(config_key) == "false"
    assert sorted(row.id for row in materialized_df.collect()) == list(range(100))
