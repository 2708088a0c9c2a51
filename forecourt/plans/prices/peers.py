"""Compare each listing with similar listings without a pairwise self-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    zeroifnull,
)

from forecourt.functions.numbers import whole_part
from forecourt.operators.joins import lookup_join
from forecourt.operators.listings import (
    MODEL_KEY,
    MODEL_YEAR_KEY,
    SNAPSHOT_KEY,
    deduplicate_snapshots,
    filter_price_report_rows,
)
from forecourt.operators.ordered import OrderedGroups
from forecourt.operators.ranking import group_window
from forecourt.operators.skew import is_skewed
from forecourt.scratch import materialize
from forecourt.sources.tables import read_listings

_CELL_KEYS = (*MODEL_YEAR_KEY, "price")


def rank_prices(cars: DataFrame) -> DataFrame:
    """Rank snapshots by price within each model year.

    The number of cheaper peers is the number of preceding rows in price order minus the preceding ties.
    """
    snapshots = deduplicate_snapshots(cars, *_CELL_KEYS)
    numbered = (
        OrderedGroups.of(
            snapshots,
            MODEL_YEAR_KEY,
            ["price", *SNAPSHOT_KEY],
            is_skewed(cars, MODEL_YEAR_KEY),
        )
        .with_total(lit(1), "peer_count", before="earlier_peers")
        .with_total(col("price"), "price_sum")
        .subdivided()
        .with_total(lit(1), "ties", before="earlier_ties")
    )
    cheaper_count = col("earlier_peers") - col("earlier_ties")
    peer_count = col("peer_count")
    return numbered.rows().select(
        *SNAPSHOT_KEY,
        "price",
        peer_count,
        (cheaper_count + 1).alias("price_rank"),
        (cheaper_count / greatest(peer_count - 1, lit(1))).alias("cheaper_share"),
        (col("price_sum") / peer_count).alias("peer_avg_price"),
    )


def count_comparables(
    cars: DataFrame, max_year_diff: int = 1, max_price_diff: int = 1000
) -> DataFrame:
    """For each snapshot, count others of the same model within ``max_year_diff`` and ``max_price_diff``.

    Prices are compared by their integer part. Results are computed once per (model, year, price) cell
    and then joined back to the snapshots.
    """
    integer_priced = cars.withColumn("price", whole_part(col("price")))
    snapshots = materialize(
        deduplicate_snapshots(integer_priced, *_CELL_KEYS, "daysonmarket")
    )
    cells = snapshots.groupBy(*_CELL_KEYS).agg(
        count("*").alias("offers"),
        F.sum("daysonmarket").alias("days_sum"),
        count("daysonmarket").alias("days_count"),
    )
    return lookup_join(
        snapshots, _sum_nearby_cells(cells, max_year_diff, max_price_diff), _CELL_KEYS
    ).selectExpr(
        *SNAPSHOT_KEY,
        "offers - 1 AS comparable_count",
        "try_divide(days_sum - nvl(daysonmarket, 0), days_count - nvl2(daysonmarket, 1, 0)) AS comparable_avg_days",
    )


def _sum_nearby_cells(
    cells: DataFrame, max_year_diff: int, max_price_diff: int
) -> DataFrame:
    """Replace each cell's totals with the sums over all cells in its year and price range, including itself.

    Prices are split into fixed-width buckets. Each cell is replicated to the neighbouring years, and to
    the adjacent bucket if it is near a boundary. Prices are integers, so the number of cells per bucket
    is bounded regardless of how many listings a model has.
    """
    # Use a power of two so that dividing a price by the bucket width is exact.
    bucket_width = 1 << (8 * max_price_diff).bit_length()
    year = col("year").cast("long")
    offset = col("place")
    near_lower_edge = offset < max_price_diff
    near_upper_edge = offset >= bucket_width - max_price_diff
    replicated = (
        cells.withColumn("strip", whole_part(col("price") / bucket_width))
        .withColumn("place", (col("price") - col("strip") * bucket_width).cast("long"))
        .withColumn(
            "for_year", explode(sequence(year - max_year_diff, year + max_year_diff))
        )
        .withColumn(
            "shift",
            explode(
                sequence(-near_lower_edge.cast("long"), near_upper_edge.cast("long"))
            ),
        )
        .withColumns(
            {
                "strip": col("strip") + col("shift"),
                "place": offset - col("shift") * bucket_width,
            }
        )
    )
    bucket_window = group_window([*MODEL_KEY, "for_year", "strip"]).orderBy("place")

    # Subtracting two cumulative sums takes linear time, whereas Spark recomputes a sliding frame for every row.
    def cumulative_sum(column: str, frame_end: int) -> Column:
        return zeroifnull(
            F.sum(column).over(
                bucket_window.rangeBetween(Window.unboundedPreceding, frame_end)
            )
        )

    metric_columns = (name for name in cells.columns if name not in _CELL_KEYS)
    totals = {
        name: cumulative_sum(name, max_price_diff)
        - cumulative_sum(name, -max_price_diff - 1)
        for name in metric_columns
    }
    return (
        replicated.withColumns(totals)
        .where("for_year = year AND shift = 0")
        .select(*cells.columns)
    )


def listing_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's price rank within its make, model and year.

    Equal prices share a rank, and ``cheaper_share`` ranges from 0 (cheapest) to 1 (most expensive).
    """
    return rank_prices(filter_price_report_rows(read_listings(spark, data_dir)))


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's number of comparables and their mean days on market.

    Snapshots are comparable if they have the same model and differ by at most one year and 1000 in price.
    """
    return count_comparables(filter_price_report_rows(read_listings(spark, data_dir)))
