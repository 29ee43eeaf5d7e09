"""Tests for the table store and the lifecycle of intermediate tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyrec import execution
from tallyrec.sources import store as store_module
from tallyrec.sources.store import Store, Table
from tests.comparison import assert_rows_equal
from tests.samples import make_df

COUNTS_TABLE = Table("counts", "name string, n bigint", key=("name",))


def upsert(store, rows):
    with store.commit("change") as commit:
        commit.upsert(
            COUNTS_TABLE,
            make_df(store.spark, rows, COUNTS_TABLE.schema),
            delete_when=F.col("n") == 0,
        )


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


@pytest.mark.parametrize("compact_after", [2, 32])
def test_upserts_and_deletes_with_and_without_compaction(
    store, monkeypatch, compact_after
):
    monkeypatch.setattr(store_module, "COMPACT_AFTER", compact_after)
    assert_rows_equal(store.read(COUNTS_TABLE), [])
    upsert(store, [("a", 1), ("b", 1), ("c", 1), (None, 1)])
    snapshot = store.snapshot()
    upsert(store, [("a", 0), (None, 2)])
    upsert(store, [("b", 0), (None, 3), ("never there", 0)])
    upsert(store, [("a", 4)])
    assert_rows_equal(
        Store(store.spark, store.path).read(COUNTS_TABLE),
        [("a", 4), ("c", 1), (None, 3)],
    )
    assert_rows_equal(
        store.read_keys(
            COUNTS_TABLE, make_df(store.spark, [(None,), ("b",)], "name string")
        ),
        [(None, 3)],
    )
    assert snapshot.read(COUNTS_TABLE).count() == 4


def test_failed_commit_is_rolled_back(store):
    with pytest.raises(RuntimeError), store.commit("doomed") as commit:
        commit.append(
            COUNTS_TABLE, make_df(store.spark, [("a", 1)], COUNTS_TABLE.schema)
        )
        raise RuntimeError
    assert store.labels() == [] and not list(Path(store.path).rglob("*.parquet"))


def test_concurrent_commit_is_rejected(store):
    with pytest.raises(FileExistsError), store.commit("slow"):
        upsert(Store(store.spark, store.path), [("a", 1)])
    assert store.labels() == ["change"]


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_dir = get_table_dir(execution.materialize(spark.range(1)))
    with execution.scratch_scope(spark):
        inner_dirs = [
            get_table_dir(df)
            for df in execution.materialize_all(spark.range(1), spark.range(2))
        ]
        assert all(table_dir.exists() for table_dir in inner_dirs)
    assert not any(table_dir.exists() for table_dir in inner_dirs)
    assert outer_dir.exists() and outer_dir.is_relative_to(
        urlparse(execution.checkpoint_root(spark)).path
    )


def test_release_removes_only_intermediate_tables(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    intermediate_df = execution.materialize(spark.range(1))
    table_dir = get_table_dir(intermediate_df)
    execution.release(input_df, intermediate_df)
    assert input_df.count() == 1 and not table_dir.exists()


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.checkpoint_root(mock_spark)
