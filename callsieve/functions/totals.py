"""Order-independent aggregates for call count, duration and cost.

The last digits of a floating-point sum vary with partitioning, which can change how a total at a
half-cent boundary rounds. Durations are therefore summed as whole seconds, and costs as whole
millionths of a dollar plus a remainder. Doubles add integers exactly. The remainder is zero for
typical costs and captures tiny fractions, huge values, NaN and infinities. The sums can be persisted
and updated incrementally, since nothing is rounded before ``rounded_totals``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rint, when

from callsieve.functions.numbers import finite_or_null
from callsieve.functions.reuse import built_once

SUM_SCHEMA = (
    "total_calls bigint, seconds double, cost_millionths double, cost_rest double"
)

_MILLION = 1e6
_LARGEST_SPLIT_COST = 1e9


@built_once
def usage_sums(finite_costs_only: bool = False) -> tuple[Column, ...]:
    """Return expressions that aggregate detail rows into the ``SUM_SCHEMA`` columns."""
    cost = finite_or_null(col("cost_usd")) if finite_costs_only else col("cost_usd")
    millionths = when(
        F.abs(cost) < _LARGEST_SPLIT_COST, rint(cost * _MILLION)
    ).otherwise(0.0)
    return (
        count("*").alias("total_calls"),
        F.sum(col("duration_seconds").cast("double")).alias("seconds"),
        F.sum(millionths).alias("cost_millionths"),
        F.sum(cost - millionths / _MILLION).alias("cost_rest"),
    )


def rounded_cost(millionths: Column, remainder: Column) -> Column:
    """Round the total cost to two decimals, with ties away from zero. Returns null if all costs were null."""
    return F.round(millionths / _MILLION + remainder, 2)


@built_once
def rounded_totals() -> tuple[Column, ...]:
    """Derive ``total_calls``, ``total_duration_minutes`` and ``total_cost`` from the ``SUM_SCHEMA`` columns."""
    return (
        col("total_calls"),
        F.round(col("seconds") / 60, 2).alias("total_duration_minutes"),
        rounded_cost(col("cost_millionths"), col("cost_rest")).alias("total_cost"),
    )
