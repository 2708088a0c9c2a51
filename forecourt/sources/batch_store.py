"""Versioned Parquet tables in one directory, committed together atomically for each batch.

A batch writes new table directories, then a commit marker that records the batch ID and the current
directories. Readers see the previous version until the marker exists, so a job can safely fail at any point.
A committed batch is never applied again. A store supports only one writer at a time.

    <folder>/<table>/<version>-<random>/part-*.parquet
    <folder>/_versions/<version>
    <folder>/_applied/batch=<batch id>

Markers are looked up by name, never by directory listing, so batches do not slow down as markers accumulate.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr, lit, zeroifnull
from pyspark.sql.types import StructType

from forecourt import files
from forecourt.limits import BROADCAST_BYTES, REWRITE_BYTES
from forecourt.operators.joins import lookup_join
from forecourt.operators.ranking import first_row_per_group
from forecourt.scratch import MaterializedTable, materialize, short_lived_tables, store

_MAX_DELTA_RATIO = 0.25
_MOST_DELTAS = 16
_MAX_IN_LIST_KEYS = 1_000
_LAYER_COLUMN = "_layer"

Entry = dict[str, Any]
Combine = Callable[[DataFrame], DataFrame]


class MergeResult(NamedTuple):
    """The new and ``previous`` rows for the ``touched`` keys. If ``touched`` is None, ``rows`` is the full table."""

    rows: DataFrame
    touched: DataFrame | None = None
    previous: DataFrame | None = None


class Tables:
    """A store's tables at one version. Changes become visible to other readers when the batch commits.

    Large tables are merge-on-read: a base sorted by key plus a list of deltas. Each delta holds the keys
    affected by one batch and all their rows, which supersede those in older layers. Keys must not be null.

    A ranked table of any size has one row per key in each layer and records its ordering columns. Reads
    select the latest row across all layers, so a batch can append a delta without reading existing layers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        entries: dict[str, Entry],
        new_part: Callable[[str], str],
    ):
        self._spark = spark
        self._folder = folder
        self._new_part = new_part
        self.entries = dict(entries)

    def __contains__(self, name: str) -> bool:
        return name in self.entries

    def read(
        self, name: str, filter_keys: MaterializedTable | None = None
    ) -> DataFrame:
        """Read a table's current rows, optionally restricting each layer to ``filter_keys`` before merging."""
        if name not in self:
            raise LookupError(f"No table {name!r} is stored under {self._folder}")
        table = self.entries[name]
        if "ranking" in table and table["deltas"]:
            return self._resolve_ranked(table, filter_keys)
        return self._resolve([table["base"]], table["deltas"], filter_keys)

    def replace(
        self, name: str, rows: DataFrame, affected_keys: DataFrame | None = None
    ) -> None:
        """Replace the rows matching ``affected_keys`` with ``rows``, or overwrite the table if it is None.

        Large tables only append a delta. Deltas are compacted into the base once they exceed a quarter of its size.
        """
        if affected_keys is None or name not in self:
            self._rewrite(
                name, rows, affected_keys.columns if affected_keys is not None else ()
            )
        elif self._due_for_rewrite(name):
            unchanged = lookup_join(
                self.read(name), affected_keys, affected_keys.columns, "anti"
            )
            self._rewrite(name, unchanged.unionByName(rows), affected_keys.columns)
        else:
            self._add_delta(name, self._write_delta(name, rows, affected_keys))

    def merge(
        self,
        name: str,
        incoming: DataFrame,
        keys: Sequence[str],
        combine: Combine,
        latest_by: Sequence[str] = (),
    ) -> MergeResult | None:
        """Upsert ``incoming`` by applying ``combine`` to the stored and incoming rows for each of its keys.

        ``combine`` must be idempotent and process each key independently. If it only keeps the row with the
        highest values in some columns (nulls lowest), pass those columns as ``latest_by`` to use a ranked table.
        In that case this returns None; use ``read`` to get the new rows.
        """
        if latest_by:
            self._merge_ranked(
                name,
                incoming,
                combine,
                {"keys": list(keys), "latest_by": list(latest_by)},
            )
            return None
        if name not in self or self._due_for_rewrite(name):
            self._rewrite(
                name,
                combine(
                    self.read(name).unionByName(incoming) if name in self else incoming
                ),
                keys,
            )
            return MergeResult(self.read(name))
        incoming = materialize(incoming)
        affected_keys = store(incoming.select(*keys).distinct())
        previous = materialize(self.read(name, affected_keys))
        rows = materialize(combine(previous.unionByName(incoming)))
        self.replace(name, rows, affected_keys.frame)
        return MergeResult(rows, affected_keys.frame, previous)

    def _merge_ranked(
        self, name: str, incoming: DataFrame, combine: Combine, ranking: Entry
    ) -> None:
        """Append the batch as a delta, or compact it with all layers into a new base. Layers share column types."""
        table = self.entries.get(name, {})
        if table.get("ranking") == ranking:
            layers = self._scan(table["base"], *_row_parts(table["deltas"]))
            if layers.dtypes == incoming.dtypes and not _needs_compaction(table):
                self._add_delta(
                    name, {"rows": self._write(f"{name}.delta", combine(incoming))}
                )
                return
            incoming = layers.unionByName(incoming)
        elif table:
            incoming = self.read(name).unionByName(incoming)
        # Skip sorting, since batches never look up keys in this base.
        self._rewrite(name, combine(incoming), keys=())
        self.entries[name]["ranking"] = ranking

    def _resolve_ranked(
        self, table: Entry, filter_keys: MaterializedTable | None
    ) -> DataFrame:
        """Return the latest row per key. For a large base, avoid shuffling rows whose keys are in no delta."""
        base = table["base"]
        delta_parts = _row_parts(table["deltas"])
        ranking = table["ranking"]
        if filter_keys is not None:
            return _get_latest_records(
                self._resolve([base, *delta_parts], [], filter_keys), ranking
            )
        if base["size"] > REWRITE_BYTES.of(self._spark):
            keys = ranking["keys"]
            changes = self._scan(*delta_parts)
            delta_keys = store(
                changes.select(*keys).distinct(),
                not_null=expr(f"count({', '.join(keys)})"),
            )
            if (
                delta_keys.size <= BROADCAST_BYTES.of(self._spark)
                and delta_keys.figures["not_null"] == delta_keys.rows
            ):
                candidates = self._resolve([base], [], delta_keys).unionByName(changes)
                return lookup_join(
                    self._scan(base), delta_keys, keys, "anti"
                ).unionByName(_get_latest_records(candidates, ranking))
        return _get_latest_records(self._scan(base, *delta_parts), ranking)

    def _resolve(
        self,
        bases: list[Entry],
        deltas: list[Entry],
        filter_keys: MaterializedTable | None = None,
    ) -> DataFrame:
        """Merge the layers, dropping rows superseded by a newer delta."""
        pruning_filter = (
            lit(True) if filter_keys is None else _key_pruning_filter(filter_keys)
        )

        def union_layers(parts: list[Entry], start: int) -> DataFrame:
            layers = (
                self._scan(part).withColumn(_LAYER_COLUMN, lit(layer))
                for layer, part in enumerate(parts, start)
            )
            rows = reduce(DataFrame.unionByName, layers).where(pruning_filter)
            return (
                rows
                if filter_keys is None
                else lookup_join(rows, filter_keys, filter_keys.frame.columns, "semi")
            )

        rows = union_layers([*bases, *(delta["rows"] for delta in deltas)], 0)
        if deltas:
            keys = self._scan(deltas[0]["keys"]).columns
            delta_keys = union_layers([delta["keys"] for delta in deltas], len(bases))
            joined = lookup_join(
                rows,
                delta_keys.groupBy(*keys).agg(F.max(_LAYER_COLUMN).alias("_top")),
                keys,
                "left",
            )
            rows = joined.where(col(_LAYER_COLUMN) >= zeroifnull("_top")).drop("_top")
        return rows.drop(_LAYER_COLUMN)

    def _add_delta(self, name: str, delta: Entry) -> None:
        deltas = [*self.entries[name]["deltas"], delta]
        self.entries[name] = {
            **self.entries[name],
            "deltas": self._compacted(name, deltas),
        }

    def _compacted(self, name: str, deltas: list[Entry]) -> list[Entry]:
        """Compact the newest deltas if there are too many, including older ones no larger than the running total."""
        if len(deltas) <= _MOST_DELTAS:
            return deltas
        start = len(deltas) - 2
        while start and _size(deltas[start - 1 : start]) <= _size(deltas[start:]):
            start -= 1
        if ranking := self.entries[name].get("ranking"):
            rows = _get_latest_records(self._scan(*_row_parts(deltas[start:])), ranking)
            return [*deltas[:start], {"rows": self._write(f"{name}.delta", rows)}]
        delta_keys = reduce(
            DataFrame.unionByName,
            (self._scan(delta["keys"]) for delta in deltas[start:]),
        )
        return [
            *deltas[:start],
            self._write_delta(name, self._resolve([], deltas[start:]), delta_keys),
        ]

    def _due_for_rewrite(self, name: str) -> bool:
        """Return whether replacing rows needs a full rewrite: the table is small, due for compaction or ranked."""
        table = self.entries[name]
        return (
            table["base"]["size"] <= REWRITE_BYTES.of(self._spark)
            or _needs_compaction(table)
            or "ranking" in table
        )

    def _rewrite(self, name: str, rows: DataFrame, keys: Sequence[str]) -> None:
        base = self._write(name, rows)
        if keys and base["size"] > REWRITE_BYTES.of(self._spark):
            # A global sort reads its input twice, so sort the materialized rows to avoid recomputing them.
            base = self._write(name, self._scan(base).orderBy(*keys))
        self.entries[name] = {"base": base, "deltas": []}

    def _write_delta(self, name: str, rows: DataFrame, delta_keys: DataFrame) -> Entry:
        sorted_rows = rows.sortWithinPartitions(*delta_keys.columns)
        return {
            "rows": self._write(f"{name}.delta", sorted_rows),
            "keys": self._write(f"{name}.keys", delta_keys.distinct()),
        }

    def _write(self, name: str, rows: DataFrame) -> Entry:
        part = self._new_part(name)
        written = store(rows, f"{self._folder}/{part}")
        return {
            "part": part,
            "size": written.size,
            "schema": written.frame.schema.jsonValue(),
        }

    def _scan(self, *entries: Entry) -> DataFrame:
        paths = (f"{self._folder}/{entry['part']}" for entry in entries)
        return self._spark.read.schema(
            StructType.fromJson(entries[0]["schema"])
        ).parquet(*paths)


def _get_latest_records(rows: DataFrame, ranking: Entry) -> DataFrame:
    return first_row_per_group(
        rows,
        ranking["keys"],
        [desc_nulls_last(column) for column in ranking["latest_by"]],
    )


def _row_parts(deltas: list[Entry]) -> list[Entry]:
    return [delta["rows"] for delta in deltas]


def _needs_compaction(table: Entry) -> bool:
    return _size(table["deltas"]) > _MAX_DELTA_RATIO * table["base"]["size"]


def _size(deltas: list[Entry]) -> int:
    return sum(part["size"] for delta in deltas for part in delta.values())


def _iter_part_folders(tables: dict[str, Entry]) -> Iterator[str]:
    for table in tables.values():
        yield table["base"]["part"]
        yield from (
            part["part"] for delta in table["deltas"] for part in delta.values()
        )


def _key_pruning_filter(keys: MaterializedTable) -> Column:
    """Build a pushdown predicate on the leading key column to skip files and row groups with no matching keys."""
    leading_col = keys.frame.columns[0]
    if keys.rows <= _MAX_IN_LIST_KEYS:
        return col(leading_col).isin({row[0] for row in keys.frame.collect()})
    return col(leading_col).between(
        *keys.frame.agg(F.min(leading_col), F.max(leading_col)).first()
    )


class BatchStore:
    """A store of versioned tables under ``folder``, updated one batch at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._own_parts = files.TempDirManager(spark, self._folder)
        if files.exists(spark, f"{self._folder}/_batches"):
            raise files.OutputPathError(
                f"{folder} holds tables in an older layout; merge into a new folder"
            )

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self._tables(self._last_marker()).read(name)

    def apply(
        self, batch_id: str | int, update_tables: Callable[[Tables], object]
    ) -> bool:
        """Run ``update_tables`` and commit, unless the batch was already applied. Return whether it ran."""
        previous = self._last_marker()
        if previous["batch"] == str(batch_id) or files.exists(
            self._spark, self._receipt(batch_id)
        ):
            return False
        # The latest marker shows that its own batch was applied. Record that in _applied before the next commit.
        if previous["version"] and not files.exists(
            self._spark, self._receipt(previous["batch"])
        ):
            files.write_marker(
                self._spark,
                self._receipt(previous["batch"]),
                {"version": previous["version"]},
            )
        tables = self._tables(previous)
        version = previous["version"] + 1
        with short_lived_tables(self._spark):
            update_tables(tables)
        if not self._is_free(version):
            raise RuntimeError(
                f"Another job has written to {self._folder} meanwhile; apply batch {batch_id} again"
            )
        marker = {"version": version, "batch": str(batch_id), "tables": tables.entries}
        files.write_marker(self._spark, self._marker(version), marker)
        # Retain the previous version for in-flight readers. Directories from earlier runs are never deleted.
        self._own_parts.keep_only(
            {
                *_iter_part_folders(previous["tables"]),
                *_iter_part_folders(tables.entries),
            }
        )
        return True

    def _last_marker(self) -> Entry:
        """Find the latest commit marker by exponential search, which relies on versions being contiguous."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(range(1, upper_bound), True, key=self._is_free)
        return files.read_marker(self._spark, self._marker(latest_version)) or {
            "version": 0,
            "batch": None,
            "tables": {},
        }

    def _is_free(self, version: int) -> bool:
        return not files.exists(self._spark, self._marker(version))

    def _marker(self, version: int) -> str:
        return f"{self._folder}/_versions/{version:012d}"

    def _receipt(self, batch_id: str | int) -> str:
        return f"{self._folder}/_applied/batch={quote(str(batch_id), safe='')}"

    def _tables(self, marker: Entry) -> Tables:
        return Tables(
            self._spark,
            self._folder,
            marker["tables"],
            partial(self._new_part, marker["version"] + 1),
        )

    def _new_part(self, version: int, table: str) -> str:
        return self._own_parts.new_name(f"{table}/{version:06d}")
