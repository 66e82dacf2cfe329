"""Per-customer usage and spend aggregations over the call detail. Rows with a null customer ID are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lit,
    row_number,
    trunc,
    unix_date,
    when,
)

from callsieve.functions.numbers import finite_or_null, is_comparable
from callsieve.functions.times import utc_date
from callsieve.functions.totals import rounded_cost, rounded_totals, usage_sums
from callsieve.operators.quantiles import assign_band, cut_points, histogram
from callsieve.workspace import materialize

STANDARD_CALL_TYPES = ("VOICE", "SMS", "DATA")


def _filter_attributed_calls(detail: DataFrame) -> DataFrame:
    return detail.where(col("customer_id").isNotNull())


def customer_sums(detail: DataFrame) -> DataFrame:
    """Return unrounded sums per customer, suitable for storing and updating incrementally."""
    return _filter_attributed_calls(detail).groupBy("customer_id").agg(*usage_sums())


def customer_totals(detail: DataFrame) -> DataFrame:
    """Return total calls, minutes and cost per customer, unsorted.

    Calls with a null duration or cost are still counted. A sum is null if all its inputs are null,
    and NaN or infinite costs propagate to the total.
    """
    return customer_sums(detail).select("customer_id", *rounded_totals())


def customer_aggregates(detail: DataFrame) -> DataFrame:
    """Build the published customer table: ``customer_totals`` sorted by ascending customer ID."""
    return customer_totals(detail).orderBy("customer_id")


def monthly_usage(detail: DataFrame) -> DataFrame:
    """Aggregate usage by customer and UTC month of the call start, with call counts by type."""
    type_counts = {
        f"{call_type.lower()}_calls": count_if(col("call_type") == call_type)
        for call_type in STANDARD_CALL_TYPES
    }
    return (
        _filter_attributed_calls(detail)
        .groupBy(
            "customer_id", trunc(utc_date("call_start"), "month").alias("call_month")
        )
        .agg(
            *usage_sums(finite_costs_only=True),
            *(count.alias(name) for name, count in type_counts.items()),
            count_if("is_international_call").alias("international_calls"),
        )
        .select(
            "customer_id",
            "call_month",
            *rounded_totals(),
            *type_counts,
            (col("total_calls") - sum(map(col, type_counts))).alias("other_calls"),
            "international_calls",
        )
    )


def spend_quintiles(totals: DataFrame) -> DataFrame:
    """Assign each customer a ``total_cost`` quintile from 1 to 5, or null if the cost is null or NaN."""
    spend = materialize(totals.select("customer_id", "total_cost"))
    values = spend.select(
        lit("total_cost").alias("column_name"), col("total_cost").alias("value")
    )
    boundaries = cut_points(histogram(values, ["column_name"])).get("total_cost", ())
    cost = col("total_cost")
    return spend.withColumn(
        "spend_band", when(is_comparable(cost), assign_band(cost, boundaries))
    )


def top_customers_by_country(detail: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top customers by international spend per destination country, breaking ties by customer ID."""
    spend = (
        _filter_attributed_calls(detail)
        .where(
            col("is_international_call") & finite_or_null(col("cost_usd")).isNotNull()
        )
        .groupBy("destination_country", "customer_id")
        .agg(*usage_sums())
        .select("destination_country", "customer_id", *rounded_totals())
    )
    # Spark also applies the rank limit before the shuffle, so popular countries do not cause skew.
    rank_window = Window.partitionBy("destination_country").orderBy(
        desc("total_cost"), "customer_id"
    )
    return (
        spend.withColumn("spend_rank", row_number().over(rank_window))
        .where(col("spend_rank") <= top_n)
        .select(
            "destination_country",
            "spend_rank",
            "customer_id",
            "total_calls",
            "total_cost",
        )
    )


def rolling_spend(detail: DataFrame) -> DataFrame:
    """Return daily and trailing seven-day call counts and finite costs per customer and active UTC day."""
    daily_totals = (
        _filter_attributed_calls(detail)
        .where(col("call_start").isNotNull())
        .groupBy("customer_id", utc_date("call_start").alias("call_date"))
        .agg(*usage_sums(finite_costs_only=True))
    )
    # Each window partition has one row per day, regardless of the customer's call volume.
    week_window = (
        Window.partitionBy("customer_id")
        .orderBy(unix_date("call_date"))
        .rangeBetween(-6, 0)
    )
    return daily_totals.select(
        "customer_id",
        "call_date",
        col("total_calls").alias("day_calls"),
        rounded_cost(col("cost_millionths"), col("cost_rest")).alias("day_cost"),
        F.sum("total_calls").over(week_window).alias("week_calls"),
        rounded_cost(
            F.sum("cost_millionths").over(week_window),
            F.sum("cost_rest").over(week_window),
        ).alias("week_cost"),
    )
