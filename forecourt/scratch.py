"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and has a measured
size that downstream steps can use to choose an execution strategy.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from forecourt import files

_run_folders: dict[tuple[str, str], str] = {}
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


@dataclass(frozen=True)
class MaterializedTable:
    """A table written to storage, with the metrics collected during the write."""

    frame: DataFrame
    rows: int
    size: int
    figures: dict[str, Any] = field(default_factory=dict)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    return f"{_step_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside the block when it exits.

    This keeps long-running streams from filling the checkpoint directory.
    """
    run_dir = _get_run_folder(spark)
    temp_dirs = files.TempDirManager(spark, run_dir)
    token = _step_folder.set(f"{run_dir}/{temp_dirs.new_name('step')}")
    try:
        yield
    finally:
        _step_folder.reset(token)
        temp_dirs.keep_only(set())


def _get_run_folder(spark: SparkSession) -> str:
    root = get_shared_root(spark)
    run_key = (spark.sparkContext.applicationId, root)
    if run_key not in _run_folders:
        _run_folders[run_key] = files.create_temp_dir(spark, root, "forecourt")
    return _run_folders[run_key]


def store(
    frame: DataFrame, path: str | None = None, **extra_metrics: Column
) -> MaterializedTable:
    """Write ``frame`` as Parquet, collecting row count, uncompressed size and ``extra_metrics`` in the same pass."""
    spark = frame.sparkSession
    path = path or new_scratch_path(spark, "table")
    observation = Observation()
    metric_exprs = {
        "_rows": F.expr("count(1)"),
        "_size": _total_bytes(frame.schema),
        **extra_metrics,
    }
    frame.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    ).write.parquet(path)
    metrics = dict(observation.get)
    return MaterializedTable(
        spark.read.schema(frame.schema).parquet(path),
        metrics.pop("_rows"),
        metrics.pop("_size") or 0,
        metrics,
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, so it is computed only once."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _total_bytes(schema: StructType) -> Column:
    size_exprs = [f"{8 * (len(schema) + 1)}L"]
    for column in schema:
        quoted_name = "`" + column.name.replace("`", "``") + "`"
        if isinstance(column.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted_name}), 0)")
        elif isinstance(column.dataType, (ArrayType, MapType, StructType)):
            # Offsets and padding make nested values up to four times the size of their string representation.
            size_exprs.append(
                f"4L * coalesce(octet_length(cast({quoted_name} AS string)), 0)"
            )
    return F.expr(f"sum({' + '.join(size_exprs)})")
