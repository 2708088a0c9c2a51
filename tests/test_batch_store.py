"""Tests for BatchStore idempotency and failure recovery, and for the shared scratch directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt import files, limits, scratch
from forecourt.operators.versions import union_versions, latest_versions
from forecourt.plans.upkeep import current_listings
from forecourt.sources import batch_store
from forecourt.sources.batch_store import BatchStore, Tables
from forecourt.sources.tables import read_listings, read_table
from tests.comparing import assert_same_rows


def add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").agg(F.sum("cars").alias("cars"))


def merge_one_car_per_key(spark, num_keys: int):
    cars_df = spark.range(num_keys).selectExpr("id AS key", "1L AS cars")
    return lambda tables: tables.merge("totals", cars_df, ["key"], add_up)


def test_apply_is_idempotent_across_store_instances(spark, tmp_path):
    applied = [
        BatchStore(spark, str(tmp_path)).apply(
            batch_id, merge_one_car_per_key(spark, 1)
        )
        for batch_id in ("a/1", "*", "a/1")
    ]
    assert applied == [True, True, False]
    assert_same_rows(BatchStore(spark, str(tmp_path)).read("totals"), [(0, 2)])


def test_interrupted_batch_is_not_committed_and_can_be_retried(spark, tmp_path):
    def fail_after_write(tables: Tables) -> None:
        merge_one_car_per_key(spark, 2)(tables)
        raise InterruptedError

    store = BatchStore(spark, str(tmp_path))
    store.apply("first", merge_one_car_per_key(spark, 1))
    with pytest.raises(InterruptedError):
        store.apply("second", fail_after_write)
    assert_same_rows(store.read("totals"), [(0, 1)])

    assert BatchStore(spark, str(tmp_path)).apply(
        "second", merge_one_car_per_key(spark, 2)
    )
    assert_same_rows(store.read("totals"), [(0, 2), (1, 1)])


def test_rejects_batch_when_concurrent_writer_commits_first(spark, tmp_path):
    def merge_with_concurrent_commit(tables: Tables) -> None:
        merge_one_car_per_key(spark, 2)(tables)
        BatchStore(spark, str(tmp_path)).apply("fast", merge_one_car_per_key(spark, 1))

    store = BatchStore(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="Another job"):
        store.apply("slow", merge_with_concurrent_commit)
    assert_same_rows(store.read("totals"), [(0, 1)])


def test_small_batches_do_not_rewrite_large_table(large_scale_spark, tmp_path):
    store = BatchStore(large_scale_spark, str(tmp_path))
    batch_sizes = [100, 2, 40, 1]
    original_base_in_use = []
    for batch_id, num_keys in enumerate(batch_sizes):
        store.apply(batch_id, merge_one_car_per_key(large_scale_spark, num_keys))
        original_base_in_use.append(
            any("/totals/000001-" in path for path in store.read("totals").inputFiles())
        )
        expected = [
            (key, sum(key < size for size in batch_sizes[: batch_id + 1]))
            for key in range(100)
        ]
        assert_same_rows(store.read("totals"), expected)
    assert original_base_in_use == [True, True, True, False]


def test_small_batch_does_not_shuffle_base_or_rewrite_existing_deltas(
    spark, tmp_path, capsys
):
    session = spark.newSession()
    session.conf.set(limits.REWRITE_BYTES.key, 0)
    session.conf.set(limits.BROADCAST_BYTES.key, 500)
    store = BatchStore(session, str(tmp_path))
    for num_keys in (5000, 200):
        store.apply(num_keys, merge_one_car_per_key(session, num_keys))
    existing_files = {
        path for path in store.read("totals").inputFiles() if "/totals" in path
    }

    def explain_and_merge_ten_keys(tables: Tables) -> None:
        tables.read("totals", scratch.store(session.range(10).toDF("key"))).explain(
            "formatted"
        )
        merge_one_car_per_key(session, 10)(tables)

    store.apply("small", explain_and_merge_ten_keys)
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan and "PushedFilters: [In(key" in plan
    assert existing_files < set(store.read("totals").inputFiles())
    assert session.read.parquet(f"{tmp_path}/totals.delta/000003-*").count() == 10
    assert_same_rows(
        store.read("totals"),
        [(key, 1 + (key < 200) + (key < 10)) for key in range(5000)],
    )


def test_delta_compaction_preserves_updates_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_store, "_MOST_DELTAS", 1)
    session = spark.newSession()
    session.conf.set(limits.REWRITE_BYTES.key, 0)
    store = BatchStore(session, str(tmp_path))
    deleted_keys_df = session.range(2, 6).toDF("key")
    store.apply("all", merge_one_car_per_key(session, 500))
    store.apply(
        "delete",
        lambda tables: tables.replace(
            "totals", tables.read("totals").limit(0), deleted_keys_df
        ),
    )
    store.apply("some", merge_one_car_per_key(session, 3))
    assert_same_rows(
        store.read("totals").where("key < 7"), [(0, 2), (1, 2), (2, 1), (6, 1)]
    )
    assert not any("delta/000002" in path for path in store.read("totals").inputFiles())


def test_latest_batch_lookup_needs_few_existence_checks(spark, tmp_path, monkeypatch):
    store = BatchStore(spark, str(tmp_path))
    checked_paths = []
    original_exists = files.exists
    assert all(store.apply(batch_id, lambda tables: None) for batch_id in range(40))
    monkeypatch.setattr(
        files,
        "exists",
        lambda session, path: checked_paths.append(path)
        or original_exists(session, path),
    )
    assert not store.apply(7, lambda tables: None) and len(checked_paths) < 16


def test_run_removes_only_its_own_stale_versions(spark, tmp_path):
    BatchStore(spark, str(tmp_path)).apply(
        "earlier run", merge_one_car_per_key(spark, 1)
    )
    store = BatchStore(spark, str(tmp_path))
    for batch_id in range(3):
        store.apply(batch_id, merge_one_car_per_key(spark, 1))
    assert sorted(
        int(path.name.split("-")[0]) for path in (tmp_path / "totals").iterdir()
    ) == [1, 3, 4]


def test_report_refresh_is_idempotent(spark, odd_dir, tmp_path):
    crawled_df = read_listings(spark, odd_dir)
    versions_df = union_versions(
        crawled_df, read_table(spark, odd_dir, "listing_updates")
    )
    current_df = current_listings.filter_active_listings(latest_versions(versions_df))
    store = BatchStore(spark, str(tmp_path))
    current_listings.refresh_segments(store, "crawl", crawled_df)
    current_listings.refresh_segments(store, "feed", current_df)
    assert {row.action for row in store.read("changes").collect()} == {
        "insert",
        "update",
        "delete",
    }
    assert_same_rows(
        store.read("report"), current_listings.compute_segment_metrics(current_df)
    )

    store.apply(
        "again",
        lambda tables: current_listings.apply_changes(tables, tables.read("changes")),
    )
    assert_same_rows(
        store.read("report"), current_listings.compute_segment_metrics(current_df)
    )


def test_scratch_tables_use_checkpoint_dir_and_short_lived_tables_are_deleted(spark):
    long_lived_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_tables(spark):
        short_lived_df = scratch.materialize(spark.range(3))
    paths = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (long_lived_df, short_lived_df)
    ]
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for path in paths
    )
    assert [path.exists() for path in paths] == [True, False]


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(cluster_session)
