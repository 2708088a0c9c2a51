"""City supply metrics. Window functions run on totals per city, model or day, never on individual cars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    lead,
    lit,
)

from forecourt.functions.bands import DEFAULT_PRICE_BANDS
from forecourt.functions.dates import utc_day_number
from forecourt.operators.joins import lookup_join
from forecourt.operators.listings import (
    MODEL_KEY,
    drop_incomplete_rows,
    get_latest_snapshots,
    filter_segment_report_rows,
    with_band,
)
from forecourt.operators.ranking import top_k_per_group
from forecourt.scratch import materialize
from forecourt.sources.tables import read_listings


def compute_band_mix(cars: DataFrame) -> DataFrame:
    """Compute per city and year each band's count and mean days, the main band and the share of the year's cars."""
    counts = (
        count_if(col("band") == label).alias(f"{label}_cars")
        for label in DEFAULT_PRICE_BANDS.labels
    )
    avg_days = (
        expr(f"avg(daysonmarket) FILTER (WHERE band = '{label}') AS {label}_days")
        for label in DEFAULT_PRICE_BANDS.labels
    )
    band_counts = array(*(f"{label}_cars" for label in DEFAULT_PRICE_BANDS.labels))
    main_band = get(
        lit(list(DEFAULT_PRICE_BANDS.labels)),
        array_position(band_counts, array_max(band_counts)).cast("int") - 1,
    )
    band_mix = materialize(
        cars.groupBy("city", "year").agg(count("*").alias("cars"), *counts, *avg_days)
    )
    band_mix = lookup_join(
        band_mix, band_mix.groupBy("year").agg(F.sum("cars").alias("total")), ["year"]
    )
    return band_mix.withColumns(
        {"main_band": main_band, "share_of_year": expr("cars / total")}
    ).drop("cars", "total")


def get_top_models(cars: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most listed models per city and band, with their local and band-wide shares."""
    counts = materialize(
        cars.groupBy("city", "band", *MODEL_KEY).agg(count("*").alias("car_count"))
    )

    def with_total(df: DataFrame, total_column: str, *keys: str) -> DataFrame:
        return df.join(
            counts.groupBy(*keys).agg(F.sum("car_count").alias(total_column)),
            list(keys),
        )

    top_models = top_k_per_group(
        counts, ["city", "band"], [desc("car_count"), *MODEL_KEY], k
    )
    top_models = with_total(top_models, "local_cars", "city", "band")
    top_models = with_total(top_models, "model_cars", "band", *MODEL_KEY)
    top_models = with_total(top_models, "band_cars", "band")
    shares = (
        "car_count / local_cars AS local_share",
        "model_cars / band_cars AS market_share",
    )
    return top_models.selectExpr(
        "city", "band", "rank", *MODEL_KEY, "car_count", *shares
    )


def compute_daily_inventory(listings: DataFrame) -> DataFrame:
    """Compute active listings, new listings and mean active listing age in days, per city and crawl day.

    To avoid exploding listings into one row per day, each listing emits a start event and an end event.
    A running sum over each city's event days gives the inventory between events.
    """
    crawl_day = utc_day_number("scraped_at")
    first_day = listings.agg(F.min(crawl_day)).scalar()
    active_intervals = (
        drop_incomplete_rows(
            get_latest_snapshots(listings, "city", "daysonmarket"), "city"
        )
        .where("daysonmarket >= 0")
        .select(
            "city",
            crawl_day.alias("seen"),
            (crawl_day - col("daysonmarket")).alias("since"),
        )
        .withColumn("counted_from", greatest("since", first_day))
    )
    events = active_intervals.selectExpr(
        "city",
        "since",
        "inline(array(named_struct('at', counted_from, 'change', 1), named_struct('at', seen + 1, 'change', -1)))",
    )
    daily_deltas = events.groupBy("city", "at").agg(
        F.sum("change").alias("cars"),
        F.sum(col("change") * col("since")).alias("start_days"),
        count_if(col("at") == col("since")).alias("new"),
    )
    city_window = Window.partitionBy("city").orderBy("at")
    running_totals = daily_deltas.withColumns(
        {
            "cars": F.sum("cars").over(city_window),
            "start_days": F.sum("start_days").over(city_window),
            "next_event": lead("at").over(city_window),
        }
    )
    daily_inventory = running_totals.where("cars > 0").withColumn(
        "day", explode(expr("sequence(at, next_event - 1)"))
    )
    return daily_inventory.selectExpr(
        "city",
        "date_from_unix_date(day) AS day",
        "cars AS cars_on_offer",
        "IF(day = at, new, 0) AS new_cars",
        "(day * cars - start_days) / cars AS avg_age_days",
    )


def city_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return car counts and mean days on market per city and year, pivoted by price band.

    ``main_band`` is the band with the most cars; ties go to the cheaper band.
    """
    return compute_band_mix(filter_segment_report_rows(read_listings(spark, data_dir)))


def city_top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three models per city and band, with their local and market-wide shares.

    A local share far above the market share indicates a regionally popular model.
    """
    return get_top_models(
        with_band(
            drop_incomplete_rows(
                read_listings(spark, data_dir), "city", *MODEL_KEY, "price"
            )
        )
    )


def daily_city_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each city's daily inventory over the crawl period from its listings' days on market.

    A listing is active from the day it went on the market through the day it was last seen.
    """
    return compute_daily_inventory(read_listings(spark, data_dir))
