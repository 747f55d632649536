"""Persistence of intermediate results in shared storage, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.runtime.files import delete_owned_folder
from linkloom.runtime.session import SHUFFLE_CLEANUP_SETTINGS, scoped_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_paths: ContextVar[list[str] | None] = ContextVar("scratch_paths", default=None)
_storage_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        sc.setCheckpointDir(configured_dir or _create_local_temp_folder(sc.master))
    return sc.getCheckpointDir()


def _create_local_temp_folder(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor of {master} can reach"
        )
    return tempfile.mkdtemp(prefix="linkloom-")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that the enclosing :func:`scratch_scope` deletes on exit."""
    path = new_shared_path(spark, prefix)
    if (scope_paths := _scratch_paths.get()) is not None:
        scope_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the checkpoints and scratch tables created in a ``with`` block when it exits.

    DataFrames built inside the block may depend on them, so write the results before exiting.
    To retain a checkpointed or materialized result beyond the block, pass it to the yielded
    function.
    """
    scope_paths: list[str] = []
    parent_paths = _scratch_paths.get()

    def retain(stored_df: DataFrame) -> DataFrame:
        scope_paths.remove(_storage_paths[stored_df])
        if parent_paths is not None:
            parent_paths.append(_storage_paths[stored_df])
        return stored_df

    token = _scratch_paths.set(scope_paths)
    try:
        yield retain
    finally:
        _scratch_paths.reset(token)
        for path in scope_paths:
            delete_owned_folder(spark, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, truncating lineage and preserving partitioning."""
    get_shared_folder(rows.sparkSession)
    stored_df = rows.checkpoint()
    _storage_paths[stored_df] = (
        stored_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    if (scope_paths := _scratch_paths.get()) is not None:
        scope_paths.append(_storage_paths[stored_df])
    return stored_df


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Prefer this to :func:`checkpoint` for data as large as the edge list and for iterative
    self-joins: the table is columnar, and the planner sees its actual size rather than an
    estimate that is squared on every iteration.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    # Ids are too high-cardinality for dictionary encoding; trying it costs a third of write time.
    rows.write.option("parquet.enable.dictionary", False).parquet(path)
    stored_df = spark.read.schema(rows.schema).parquet(path)
    _storage_paths[stored_df] = path
    return stored_df


@contextmanager
def holding() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that caches a reused DataFrame on executors with a lazy local checkpoint.

    Cached DataFrames preserve their partitioning and are computed on first use. If that use is a
    :func:`checkpoint`, they also keep their lineage and can be recomputed after executor loss.
    The cached data and its shuffle files are removed when the ``with`` block exits.
    """
    cached_rdds = []

    def cache_locally(rows: DataFrame) -> DataFrame:
        # Disable shuffle cleanup, or Spark would release the shuffles before they have run.
        with scoped_settings(
            rows.sparkSession, dict.fromkeys(SHUFFLE_CLEANUP_SETTINGS, "false")
        ):
            cached_df = rows.localCheckpoint(eager=False)
        cached_rdds.append(cached_df._jdf.logicalPlan().rdd())
        return cached_df

    try:
        yield cache_locally
    finally:
        for rdd in reversed(cached_rdds):
            rdd.cleanShuffleDependencies(False)
            rdd.unpersist(False)


def release(*dfs: DataFrame) -> None:
    """Delete the files of :func:`checkpoint` or :func:`materialize` results no longer needed.

    Only the exact objects returned by those functions are released; other DataFrames are ignored.
    """
    for df in dfs:
        if path := _storage_paths.pop(df, None):
            delete_owned_folder(df.sparkSession, path)


def non_owning_view(df: DataFrame) -> DataFrame:
    """Return a view of ``df`` for which :func:`release` is a no-op."""
    return df.select("*")


def store_with_metrics(
    store: Callable[[DataFrame], DataFrame], rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run ``store`` on ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    if not metrics:
        return store(rows), {}
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return store(rows.observe(observation, *metric_cols)), observation.get


def store_with_count(
    store: Callable[[DataFrame], DataFrame], rows: DataFrame
) -> tuple[DataFrame, int]:
    """Run ``store`` on ``rows`` and count them in the same pass."""
    stored_df, metrics = store_with_metrics(store, rows, n_rows=count("*"))
    return stored_df, metrics["n_rows"]


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, which needs no tasks to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
