"""Enrich rows from the site and inverter dimension tables, which grow with the fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarcast.operators.joins import lookup_join

UNKNOWN_AREA = "unknown"


def with_price_area(
    df: DataFrame, sites: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Add `price_area`, defaulting to `unknown` if the site has none or is missing from `sites`."""
    joined = lookup_join(
        df, sites.select("site_id", "price_area"), ["site_id"], "left", key_source
    )
    return joined.withColumn(
        "price_area", F.coalesce("price_area", F.lit(UNKNOWN_AREA))
    )


def with_rating(df: DataFrame, inverters: DataFrame) -> DataFrame:
    """Add `peak_w`, which is null if the inverter is missing from `inverters`."""
    return lookup_join(
        df, inverters.select("inverter_id", "peak_w"), ["inverter_id"], "left"
    )


def filter_rated_inverters(df: DataFrame, inverters: DataFrame) -> DataFrame:
    """Keep the rows of inverters with a positive rating, and add it as `peak_w`."""
    ratings = inverters.where("peak_w > 0").select("inverter_id", "peak_w")
    return lookup_join(df, ratings, ["inverter_id"])
