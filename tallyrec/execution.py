"""Helpers for materializing intermediate tables, estimating task counts and running Spark actions concurrently.

Results reused by several downstream steps are written as Parquet under ``spark.checkpoint.dir``. Unlike a cache,
such a table survives executor loss and truncates the lineage. It also gives the planner accurate size statistics,
so Spark broadcasts it only when it is small and otherwise plans a shuffle join whose skewed partitions it can split.
"""

from __future__ import annotations

import contextvars
import math
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyrec import filesystem

MAX_TASKS = 200_000
MAX_CONCURRENT_ACTIONS = 8

# Snappy, Spark's default Parquet codec, only compresses repeated byte sequences, which are rare in opaque ids.
COMPRESSION = "zstd"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of writes in progress and the original shuffle cleanup setting to restore.
_active_writers: dict[SparkSession, tuple[int, str]] = {}
_active_writers_lock = threading.Lock()

_application_folders: dict[tuple[str, str], str] = {}
_table_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_application_lock = threading.Lock()
_scope_folder: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scope_folder", default=None
)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory configured for the session.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="tallyrec-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def _get_application_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder, which is created on first use and deleted on exit."""
    with _application_lock:
        root = checkpoint_root(spark)
        key = spark.sparkContext.applicationId, root
        if key not in _application_folders:
            folder = filesystem.join(root, f"tallyrec-{uuid.uuid4().hex}")
            fs, hadoop_path = filesystem.resolve(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_folders[key] = folder
        return _application_folders[key]


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique shared path, cleaned up with the enclosing ``scratch_scope`` or else on application exit."""
    return filesystem.join(
        _scope_folder.get() or _get_application_folder(spark), uuid.uuid4().hex
    )


def _remove_scratch(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = filesystem.resolve(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit. Required for long-running jobs."""
    folder = scratch_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _remove_scratch(spark, folder)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, restoring the setting when the last thread exits the block."""
    with _active_writers_lock:
        writer_count, original_setting = _active_writers.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _active_writers[spark] = writer_count + 1, original_setting
    try:
        yield
    finally:
        with _active_writers_lock:
            writer_count, original_setting = _active_writers.pop(spark)
            if writer_count > 1:
                _active_writers[spark] = writer_count - 1, original_setting
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to an intermediate table and read it back with ``spark`` (default: the frame's session).

    Shuffle files are deleted immediately, because they accumulate in long jobs if left to driver garbage collection.
    """
    spark = spark or frame.sparkSession
    folder = scratch_folder(spark)
    with _shuffle_cleanup_enabled(frame.sparkSession):
        frame.write.parquet(folder, compression=COMPRESSION)
    materialized = spark.read.schema(frame.schema).parquet(folder)
    _table_folders[materialized] = folder
    return materialized


def release(*frames: DataFrame) -> None:
    """Delete intermediate tables that are no longer needed. Ignores DataFrames not returned by ``materialize``."""
    for frame in frames:
        if folder := _table_folders.pop(frame, None):
            _remove_scratch(frame.sparkSession, folder)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``frame``, preserving its partitioning. On exit, unpersist it and delete its shuffle files."""
    try:
        frame.persist().count()
        rdd = frame.rdd
        yield frame
    finally:
        frame.unpersist()
    rdd.cleanShuffleDependencies()


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]


def estimate_task_count(
    spark: SparkSession, total_work: float, work_per_task: float
) -> int:
    """Estimate the task count, at least one per core, for a stage whose input size does not reflect its cost."""
    return max(
        spark.sparkContext.defaultParallelism,
        min(MAX_TASKS, math.ceil(total_work / work_per_task)),
    )
