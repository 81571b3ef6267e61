"""Helpers for small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a small JSON file, or return None if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Create a JSON file atomically. An existing file is never overwritten."""
    filesystem, target_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    if filesystem.exists(target_path) or not filesystem.rename(temp_path, target_path):
        raise FileExistsError(f"Another writer has already created {path}")


def claim_output(spark: SparkSession, path: str) -> str:
    """Check that `path` is safe to write, record an ownership marker and return the path.

    A rerun may overwrite its own earlier output, but never unrelated data at the same path.
    """
    parent_dir, name = path.rsplit("/", 1)
    marker_path = f"{parent_dir}/_outputs/{name}.json"
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by a job; choose another output folder"
            )
        create_json(spark, marker_path, {"output": name})
    return path
