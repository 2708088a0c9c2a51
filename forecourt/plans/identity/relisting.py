"""Group listings of the same car. Relisting resets days on market, so it must be summed across listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from forecourt.operators.components import connected_components
from forecourt.operators.joins import lookup_join
from forecourt.operators.listings import get_latest_snapshots
from forecourt.scratch import materialize, store
from forecourt.sources.tables import read_listings


def group_relistings(listings: DataFrame) -> DataFrame:
    """Map each listing to a car: its connected component in the undirected ``relisted_from`` graph."""
    latest_snapshots = store(
        get_latest_snapshots(listings, "relisted_from", "daysonmarket").selectExpr(
            "listing_id", "relisted_from", "bigint(greatest(daysonmarket, 0)) AS days"
        )
    )
    relisted = latest_snapshots.frame.where("relisted_from != listing_id")
    candidate_edges = relisted.selectExpr(
        "relisted_from AS listing_id", "listing_id AS later"
    )
    edges = lookup_join(candidate_edges, latest_snapshots, ["listing_id"], "semi")
    components = connected_components(edges).withColumnRenamed("node", "listing_id")
    members = materialize(
        latest_snapshots.frame.join(components, "listing_id", "left").drop(
            "relisted_from"
        )
    )
    linked = members.where("component IS NOT NULL")
    car_totals = linked.groupBy("component").agg(
        F.min("listing_id").alias("car_id"),
        count("*").alias("listing_count"),
        F.sum("days").alias("total_days"),
    )
    singletons = members.where("component IS NULL").selectExpr(
        "listing_id",
        "listing_id AS car_id",
        "1L AS listing_count",
        "days AS total_days",
    )
    return singletons.unionByName(
        lookup_join(linked, car_totals, ["component"]).drop("component", "days")
    )


def relisting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing with its car's ID, listing count and total days on market.

    ``car_id`` is the smallest of the car's listing IDs.
    """
    return group_relistings(read_listings(spark, data_dir))
