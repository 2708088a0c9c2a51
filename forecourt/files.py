"""File system helpers for jobs: path validation, file listings and marker files."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


class OutputPathError(ValueError):
    """Raised when a job rejects its output path, before anything is modified."""


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists."""
    if exists(spark, path):
        raise OutputPathError(f"Output path already exists: {path}")


def require_disjoint_paths(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Fail if overwriting the output would delete the input, or if the next run would read the output as input."""
    source, target = (_qualify_path(spark, path) for path in (input_path, output_path))
    if source.startswith(target):
        raise OutputPathError(
            f"The output {output_path} would replace the input {input_path}"
        )
    if target.startswith(source):
        raise OutputPathError(
            f"The output {output_path} would become part of the input {input_path}"
        )


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list each data file's ``path``, ``length`` and ``modificationTime`` without reading its content."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .drop("content")
    )


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


class TempDirManager:
    """Generates unique directory names and cleans up only the directories it named."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._parent = parent
        self._names: set[str] = set()

    def new_name(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self._names.add(name)
        return name

    def keep_only(self, names: set[str]) -> None:
        for name in self._names - names:
            fs, hadoop_path = _resolve_hadoop_path(
                self._spark, f"{self._parent}/{name}"
            )
            fs.delete(hadoop_path, True)
        self._names &= names


def write_marker(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Atomically write a small JSON marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not write {path}")


def read_marker(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return the parsed content of a marker file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
