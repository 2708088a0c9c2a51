"""Combine crawled listings and feed updates into a single version history.

A version holds a listing's full state at its ``as_of`` timestamp. When timestamps tie, an update takes
precedence over a crawled row, whose ``update_id`` is null, and the highest ``update_id`` wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from forecourt.operators.listings import CAR_COLUMNS
from forecourt.operators.ranking import first_row_per_group

VERSION_ORDER = ("as_of", "update_id")


def listings_to_versions(listings: DataFrame) -> DataFrame:
    return listings.selectExpr(
        "listing_id",
        *CAR_COLUMNS,
        "scraped_at AS as_of",
        "CAST(NULL AS bigint) AS update_id",
        "false AS removed",
    )


def updates_to_versions(updates: DataFrame) -> DataFrame:
    return updates.selectExpr(
        "listing_id",
        *CAR_COLUMNS,
        "updated_at AS as_of",
        "update_id",
        "op = 'remove' AS removed",
    )


def union_versions(listings: DataFrame, updates: DataFrame) -> DataFrame:
    return listings_to_versions(listings).unionByName(updates_to_versions(updates))


def latest_versions(versions: DataFrame, *per: str) -> DataFrame:
    """Return the latest version of each listing, or of each combination of listing and ``per`` columns.

    Removals are ranked like any other version. They must be kept as tombstones, or a late-arriving
    older update would restore the listing.
    """
    return first_row_per_group(
        versions,
        ["listing_id", *per],
        [desc_nulls_last(column) for column in VERSION_ORDER],
    )
