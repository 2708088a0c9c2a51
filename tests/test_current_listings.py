"""Tests for per-batch cost and read consistency of the current listings table. All rows are synthetic."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from forecourt import limits, scratch
from forecourt.operators.versions import (
    listings_to_versions,
    updates_to_versions,
    latest_versions,
)
from forecourt.plans.upkeep.current_listings import add_crawl_batch, add_feed_batch
from forecourt.sources import batch_store
from forecourt.sources.batch_store import BatchStore
from forecourt.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows
from tests.odd_tables import START


def make_listings_df(spark, ids) -> DataFrame:
    rows = [
        {"listing_id": listing_id, "city": "Oxby", "scraped_at": START}
        for listing_id in ids
    ]
    return spark.createDataFrame(rows, SCHEMAS["listings"])


def make_updates_df(spark, *updates: tuple) -> DataFrame:
    """Build updates from ``(update_id, listing_id, op, days_after_crawl)`` tuples, leaving all car columns null."""
    rows = [
        {
            "update_id": update_id,
            "listing_id": listing_id,
            "op": op,
            "updated_at": START + timedelta(days=days),
        }
        for update_id, listing_id, op, days in updates
    ]
    return spark.createDataFrame(rows, SCHEMAS["listing_updates"])


def session_with_exceeded_limits(spark, *exceeded: limits.ConfigLimit):
    session = spark.newSession()
    for limit in exceeded:
        session.conf.set(limit.key, 0)
    return session


def test_batch_reads_no_stored_rows_and_writes_only_its_own_listings(
    any_spark, tmp_path, monkeypatch
):
    store = BatchStore(any_spark, str(tmp_path))
    writes = []

    def store_spy(df: DataFrame, *args, **kwargs) -> scratch.MaterializedTable:
        materialized = scratch.store(df, *args, **kwargs)
        writes.append((df.inputFiles(), materialized.rows))
        return materialized

    monkeypatch.setattr(batch_store, "store", store_spy)
    add_crawl_batch(store, "crawl", make_listings_df(any_spark, range(100)))
    batch_df = make_updates_df(
        any_spark, (1, 7, "change", 1), (2, 7, "change", 2), (3, 8, "remove", 1)
    )
    assert [add_feed_batch(store, "feed", batch_df) for _ in range(2)] == [True, False]
    assert writes == [([], 100), ([], 2)]


@pytest.mark.parametrize(
    "exceeded",
    [(), (limits.REWRITE_BYTES,), (limits.REWRITE_BYTES, limits.BROADCAST_BYTES)],
    ids=["small", "large", "large with many changes"],
)
def test_new_reader_sees_latest_versions_after_each_batch(
    spark, tmp_path, monkeypatch, exceeded
):
    monkeypatch.setattr(batch_store, "_MOST_DELTAS", 2)
    session = session_with_exceeded_limits(spark, *exceeded)
    store = BatchStore(session, str(tmp_path))
    crawled_df = make_listings_df(session, [*range(100), 1, None])
    add_crawl_batch(store, "crawl", crawled_df)
    batches = [
        [
            (5, 1, "remove", 3),
            (6, 2, "change", 0),
            (7, 3, "change", -1),
            (8, 200, "change", 1),
            (8, 200, "change", 1),
        ],
        [],
        [(4, 1, "change", 2), (3, 2, "remove", 0), (8, 200, "change", 1)],
        [(9, 1, "add", 4), (10, None, "change", 1)],
        [(11, None, "remove", -1), *((100 + i, i, "change", 1) for i in range(60))],
        [(12, 4, "remove", 2)],
        [(13, 4, "change", 1)],
    ]
    versions_df = listings_to_versions(crawled_df)
    original_base_in_use = []
    for batch_id, updates in enumerate(batches):
        add_feed_batch(store, str(batch_id), make_updates_df(session, *updates))
        versions_df = scratch.materialize(
            versions_df.unionByName(
                updates_to_versions(make_updates_df(session, *updates))
            )
        )
        current_df = BatchStore(session, str(tmp_path)).read("listings")
        assert_same_rows(current_df, latest_versions(versions_df))
        original_base_in_use.append(
            any("/listings/000001-" in path for path in current_df.inputFiles())
        )
    assert original_base_in_use == [True] * 5 + [False] * 2


def test_reading_large_table_shuffles_only_changed_listings(spark, tmp_path, capsys):
    session = session_with_exceeded_limits(spark, limits.REWRITE_BYTES)
    store = BatchStore(session, str(tmp_path))
    add_crawl_batch(store, "crawl", make_listings_df(session, range(100)))
    add_feed_batch(store, "feed", make_updates_df(session, (1, 7, "change", 1)))
    store.read("listings").explain()
    unshuffled_plan, shuffled_plan = capsys.readouterr().out.split(
        "Exchange hashpartitioning"
    )
    assert "LeftAnti" in unshuffled_plan and "LeftSemi" in shuffled_plan


def test_upsert_and_replace_batches_can_be_interleaved(any_spark, tmp_path):
    store = BatchStore(any_spark, str(tmp_path))
    crawled_df = listings_to_versions(make_listings_df(any_spark, range(100)))

    def delete_listing(listing_id: int):
        key_df = any_spark.range(listing_id, listing_id + 1).toDF("listing_id")
        return lambda tables: tables.replace("listings", crawled_df.limit(0), key_df)

    def copy_first_four(tables) -> None:
        tables.replace(
            "four",
            tables.read(
                "listings", scratch.store(any_spark.range(4).toDF("listing_id"))
            ),
        )

    store.apply(
        "crawl",
        lambda tables: tables.merge(
            "listings", crawled_df, ["listing_id"], latest_versions
        ),
    )
    store.apply("delete 0", delete_listing(0))
    for listing_id in (1, 2):
        add_feed_batch(
            store,
            f"change {listing_id}",
            make_updates_df(any_spark, (10 + listing_id, listing_id, "change", 1)),
        )
    store.apply("copy", copy_first_four)
    store.apply("delete 2", delete_listing(2))
    assert_same_rows(
        store.read("four").select("listing_id", "update_id"),
        [(1, 11), (2, 12), (3, None)],
    )
    current_df = store.read("listings").where("listing_id < 4")
    assert_same_rows(current_df.select("listing_id", "update_id"), [(1, 11), (3, None)])


def test_batch_with_wider_column_type_widens_table_schema(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    add_crawl_batch(store, "narrow", make_listings_df(spark, [1]))
    add_crawl_batch(
        store, "wide", make_listings_df(spark, [2]).withColumn("year", lit(2**40))
    )
    assert_same_rows(
        store.read("listings").select("listing_id", "year"), [(1, None), (2, 2**40)]
    )
