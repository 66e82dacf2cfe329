"""Estimate missing or invalid call costs with a model trained on rated calls.

A tariff multiplies a base price per call type by duration and route factors, so the model is
additive in log cost, which also limits the influence of occasional overcharges. It is fitted by
backfitting on a table with one row per feature combination: each term's effects are adjusted in
turn toward the mean residual.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    ln,
    when,
)

from callsieve.models.features import (
    standard_call_type,
    effective_duration_seconds,
    log_bucket,
    route,
    row_role,
    zone,
)
from callsieve.workspace import materialize

MAX_USABLE_COST = 1_000.0

# Offset added before the log transform to avoid log(0) for free calls.
_CENT = 0.01

# Regularization strength: an effect estimated from this many rated calls is halved.
_SHRINKAGE = 2.0

# Grouping columns for each effect within a call type, in fitting order. Coarse terms come first
# and act as a fallback when a finer term has no data.
_TERMS = ((), ("zone",), ("doublings",), ("route",), ("step",), ("route",))

_CELL_KEYS = ("kind", "zone", "route", "doublings", "step")


def estimate_costs(detail_df: DataFrame, split_date: date) -> DataFrame:
    """Return each record's ``cost_usd``, ``row_role`` and ``estimated_cost``.

    Valid costs range from 0 to ``MAX_USABLE_COST``, and estimates are clamped to that range. Training
    uses only valid costs ingested before ``split_date``; if there are none, every estimate is 0.
    """
    cost = col("cost_usd")
    seconds = effective_duration_seconds()
    records = materialize(
        detail_df.select(
            "record_hash",
            "cost_usd",
            row_role(cost.between(0, MAX_USABLE_COST), split_date, "unrated").alias(
                "row_role"
            ),
            standard_call_type().alias("kind"),
            zone().alias("zone"),
            route().alias("route"),
            log_bucket(seconds).alias("doublings"),
            log_bucket(seconds, steps_per_doubling=4).alias("step"),
        )
    )
    output_cols = ["record_hash", "cost_usd", "row_role"]
    log_cost = when(col("row_role") == "train", ln(cost + _CENT))
    mean_log_cost = records.agg(avg(log_cost)).first()[0]
    if mean_log_cost is None:
        return records.select(*output_cols, lit(0.0).alias("estimated_cost"))

    # Feature cardinalities bound the size of this aggregate, and therefore of the broadcast tariff table.
    agg_df = records.groupBy(*_CELL_KEYS).agg(
        count(log_cost).alias("rated"),
        coalesce(F.sum(log_cost), lit(0.0)).alias("log_sum"),
    )
    agg_df = agg_df.withColumn("fitted", lit(mean_log_cost))
    for term in _TERMS:
        window = Window.partitionBy("kind", *term)
        residual = F.sum(col("log_sum") - col("rated") * col("fitted")).over(window)
        agg_df = agg_df.withColumn(
            "fitted",
            col("fitted") + residual / (F.sum("rated").over(window) + _SHRINKAGE),
        )
    estimate = least(greatest(exp("fitted") - _CENT, lit(0.0)), lit(MAX_USABLE_COST))
    tariff_df = agg_df.select(*_CELL_KEYS, F.round(estimate, 4).alias("estimated_cost"))
    return records.join(broadcast(tariff_df), list(_CELL_KEYS)).select(
        *output_cols, "estimated_cost"
    )
