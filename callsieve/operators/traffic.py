"""Traffic aggregates by time and route, from the call detail. Cost totals exclude NaN and infinite costs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, grouping_id, when

from callsieve.functions.times import utc_date, utc_hour_start
from callsieve.functions.totals import rounded_totals, usage_sums


def daily_rollup(detail: DataFrame) -> DataFrame:
    """Roll up totals and distinct customers per UTC day and call type, per day, and overall.

    ``grain`` distinguishes a subtotal from a group whose date or type is null in the data.
    """
    level = grouping_id()
    grain = when(level == 0, "day_type").when(level == 1, "day").otherwise("all")
    return (
        detail.withColumn("call_date", utc_date("call_start"))
        .rollup("call_date", "call_type")
        .agg(
            grain.alias("grain"),
            *usage_sums(finite_costs_only=True),
            count_distinct("customer_id").alias("customer_count"),
        )
        .select("grain", "call_date", "call_type", *rounded_totals(), "customer_count")
    )


def hourly_sums(detail: DataFrame) -> DataFrame:
    """Sum usage per UTC start hour and call type, unrounded so it can be stored and updated incrementally."""
    return (
        detail.where(col("call_start").isNotNull())
        .groupBy(utc_hour_start("call_start").alias("hour_start"), "call_type")
        .agg(*usage_sums(finite_costs_only=True))
    )


def route_traffic(detail: DataFrame) -> DataFrame:
    """Return totals per origin and destination country, with each route's share of its origin's calls."""
    route_keys = ["origin_country", "destination_country", "is_international_call"]
    origin_calls = F.sum("total_calls").over(Window.partitionBy("origin_country"))
    return (
        detail.groupBy(*route_keys)
        .agg(*usage_sums(finite_costs_only=True))
        .select(
            *route_keys,
            *rounded_totals(),
            (col("total_calls") / origin_calls).alias("origin_share"),
        )
    )


def unattributed_usage(detail: DataFrame) -> DataFrame:
    """Return the usage with no customer to bill per ingestion date, with its share of that day's calls."""
    daily_calls = F.sum("total_calls").over(Window.partitionBy("ingestion_date"))
    return (
        detail.groupBy("ingestion_date", "customer_id_is_null")
        .agg(*usage_sums(finite_costs_only=True))
        .withColumn("call_share", col("total_calls") / daily_calls)
        .where("customer_id_is_null")
        .select("ingestion_date", *rounded_totals(), "call_share")
    )
