"""Iterative outlier trimming until the bounds converge."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from callsieve.functions.numbers import finite_or_null
from callsieve.operators.joins import null_safe_join
from callsieve.operators.quantiles import (
    histogram,
    contains_rank,
    unpivot_measures,
    quintile_rank,
    rank_values,
)
from callsieve.workspace import Scratch, materialize


def trim_outliers_by_call_type(detail: DataFrame, multiplier: float = 3.0) -> DataFrame:
    """Compute the converged bounds of each call type's finite durations and costs; see ``trim_outliers``."""
    keys = ["call_type", "column_name"]
    finite_values = unpivot_measures(detail, "call_type").where(
        finite_or_null(col("value")).isNotNull()
    )
    return trim_outliers(histogram(finite_values, keys), keys, multiplier)


def trim_outliers(
    value_counts: DataFrame, keys: Sequence[str], multiplier: float = 3.0
) -> DataFrame:
    """Trim each group's values more than ``multiplier`` * (p80 - p20) outside [p20, p80], until convergence.

    ``value_counts`` is a histogram of finite values. It is ranked once, and a group's remaining values
    always form a contiguous rank range with offset ``skipped`` and length ``kept_count``. Each iteration
    updates only those two numbers. They are materialized as one row per group, so Spark can broadcast
    them instead of shuffling the histogram. Converged groups are excluded from later iterations.
    """
    with Scratch(value_counts.sparkSession) as scratch:
        ranked = scratch.store(rank_values(value_counts, keys))
        active_groups = scratch.store(
            ranked.where(col("below") == 0).select(
                *keys,
                col("below").alias("skipped"),
                col("value_count").alias("kept_count")
            )
        )
        iterations = []
        while not iterations or not active_groups.isEmpty():
            result = _trim_once(ranked, active_groups, keys, multiplier, scratch)
            iterations.append(
                scratch.store(result.withColumn("rounds", lit(len(iterations))))
            )
            active_groups = (
                iterations[-1]
                .where(col("removed") > 0)
                .select(*keys, "skipped", "kept_count")
            )
        converged = reduce(DataFrame.union, iterations).where(col("removed") == 0)
        return materialize(
            converged.select(
                *keys,
                "value_count",
                "kept_count",
                "lower_bound",
                "upper_bound",
                "rounds"
            )
        )


def _trim_once(
    ranked: DataFrame,
    active_groups: DataFrame,
    keys: Sequence[str],
    multiplier: float,
    scratch: Scratch,
) -> DataFrame:
    rank_offset = col("skipped")
    kept_count = col("kept_count")
    value = col("value")
    p20, p80 = (
        F.max(when(contains_rank(rank_offset + quintile_rank(k, kept_count)), value))
        for k in (1, 4)
    )
    bounds = scratch.store(
        null_safe_join(ranked, active_groups, keys)
        .groupBy(*keys, "skipped", "kept_count")
        .agg(
            (p20 - multiplier * (p80 - p20)).alias("lower_bound"),
            (p80 + multiplier * (p80 - p20)).alias("upper_bound"),
        )
    )
    in_rank_range = (col("below") >= rank_offset) & (
        col("through") <= rank_offset + kept_count
    )
    return (
        null_safe_join(ranked, bounds, keys)
        .where(in_rank_range & value.between(col("lower_bound"), col("upper_bound")))
        .groupBy(*keys, "value_count", "lower_bound", "upper_bound")
        .agg(
            F.min("below").alias("skipped"),
            F.sum("copies").alias("kept_count"),
            (F.max(kept_count) - F.sum("copies")).alias("removed"),
        )
    )
