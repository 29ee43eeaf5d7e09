"""Test that materializing intermediate tables leaves no shuffle files on disk."""

import time
from pathlib import Path

from tallyrec.execution import materialize_all


def test_shuffle_files_are_deleted_after_materialization(spark):
    local_dirs = [
        Path(str(local_dir))
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def list_shuffle_files():
        return {
            path for local_dir in local_dirs for path in local_dir.rglob("shuffle_*")
        }

    initial_files = list_shuffle_files()
    initial_setting = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    tables = materialize_all(
        *(spark.range(num_rows).repartition(3) for num_rows in (10, 1000, 20_000))
    )
    deadline = time.monotonic() + 3
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files
    assert [len(table.collect()) for table in tables] == [10, 1000, 20_000]
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == initial_setting
    )
