"""Tests for atomic Parquet writes and the scratch storage used by jobs."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from plyhouse.errors import PlyhouseError
from plyhouse.runtime import (
    literal_table,
    materialize,
    materialize_result,
    shared_folder,
    temporary_table,
)

SCHEMA = "key int, amount bigint"


@pytest.fixture
def root(tmp_path):
    return tmp_path / "a table [é] 100%"


def rows(spark, *values):
    return literal_table(spark, values, SCHEMA).coalesce(1)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in materialize(rows(spark, (1, 1))).inputFiles()[0]
    )


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary_table(rows(spark, (1, 1))) as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()


def test_materialized_result_is_readable_after_intermediate_cleanup(spark):
    intermediate_files = []

    def build():
        intermediate_df = materialize(
            materialize_result(spark, lambda: rows(spark, (1, 1)))
        )
        intermediate_files.extend(
            Path(urlparse(file).path) for file in intermediate_df.inputFiles()
        )
        return intermediate_df

    existing_df = materialize(rows(spark, (2, 2)))
    assert materialize_result(spark, build).union(existing_df).collect() == [
        (1, 1),
        (2, 2),
    ]
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(PlyhouseError, match="spark.checkpoint.dir"):
        shared_folder(cluster)
