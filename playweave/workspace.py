"""Scratch storage for intermediate tables, and default output directories for jobs.

Both live under `spark.checkpoint.dir`, a directory shared by all executors, so the data survives
executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from playweave.sources import files

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# Rows of ids compress to a few bytes, so row groups must be small to split evenly across tasks.
_ROW_GROUP_BYTES = 8 << 20

_scope_dir: ContextVar[str | None] = ContextVar("scope_dir", default=None)
_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local mode falls back to a temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="playweave-"))
    return spark.sparkContext.getCheckpointDir()


def job_dir(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return `output_dir` if given, or else a unique path for the job in the shared directory."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else _unique_path(shared_dir(spark), job_name)
    )


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back, using `spark` if given.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing
    broadcast joins. The table is deleted when it is passed to `release`, when the enclosing
    `scratch_scope` exits or, outside a scope, when the application ends.
    """
    spark = spark or df.sparkSession
    scope_dir = _scope_dir.get()
    path = _unique_path(scope_dir or shared_dir(spark), "scratch")
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    if scope_dir is None:
        filesystem, hadoop_path = files.resolve_hadoop_path(spark, path)
        filesystem.deleteOnExit(hadoop_path)
    table = spark.read.schema(df.schema).parquet(path)
    _scratch_paths[table] = path
    return table


def release(*tables: DataFrame | None) -> None:
    """Delete `materialize` tables that will not be read again. Other arguments are ignored."""
    for table in tables:
        if table is not None and (path := _scratch_paths.pop(table, None)):
            filesystem, hadoop_path = files.resolve_hadoop_path(
                table.sparkSession, path
            )
            filesystem.cancelDeleteOnExit(hadoop_path)
            filesystem.delete(hadoop_path, True)


def rematerialize(previous: DataFrame | None, df: DataFrame) -> DataFrame:
    """Materialize the next iteration's result and release the previous one."""
    table = materialize(df)
    release(previous)
    return table


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in the block on exit, so long streams do not accumulate them."""
    path = _unique_path(shared_dir(spark), "scratch")
    token = _scope_dir.set(path)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        filesystem, hadoop_path = files.resolve_hadoop_path(spark, path)
        filesystem.delete(hadoop_path, True)


def _unique_path(parent: str, prefix: str) -> str:
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"
