"""Per-customer anomaly scoring of calls based on route, hour, duration and cost.

A call's probability is factored into four conditional probabilities, one per feature. An expensive
call is therefore not anomalous if it is long and international, nor is a night call from a customer
who usually calls at night. Each factor is estimated from the customer's other calls and smoothed
toward the global distribution when data is sparse. The score is the surprisal in bits:
-log2(probability).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    nullif,
    struct,
    when,
)

from callsieve.functions.numbers import finite_or_null
from callsieve.functions.times import utc_hour_of_day
from callsieve.models.features import (
    standard_call_type,
    effective_duration_seconds,
    log_bucket,
    route,
)
from callsieve.operators.joins import salted_join
from callsieve.workspace import materialize

# Maps each scored feature to the features it is conditioned on.
FACTORS = {
    "route": ("kind",),
    "hour": ("kind",),
    "duration": ("kind",),
    "cost": ("kind", "route", "duration"),
}

# Weight of the global prior, as an equivalent number of the customer's own calls.
_PRIOR_CALLS = 10.0

# Assumed feature cardinality for the uniform base prior.
_POSSIBLE_VALUES = 32

# Each task sorts its aggregated rows several times, so it needs far more memory than Spark infers from shuffle size.
CELLS_PER_TASK = 200_000


def _categorical_features() -> dict[str, Column]:
    """Return the feature expressions by name. Each is non-null and has bounded cardinality."""
    cost = finite_or_null(F.col("cost_usd"))
    return {
        "kind": standard_call_type(),
        "route": route(),
        "hour": coalesce(floor(utc_hour_of_day("call_start") / 4), lit(-1)).cast("int"),
        "duration": least(log_bucket(effective_duration_seconds()), lit(20)),
        "cost": when(cost < 0, -2).otherwise(
            log_bucket(when(cost >= 0, least(cost, lit(1e4)) * 100))
        ),
    }


def _with_counts(counts_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Add leave-one-out call counts for each factor within ``partition_cols``.

    ``comparable_*`` counts calls with the same conditioning features, and ``alike_*`` those that also
    match the scored feature. The finest groupings come first so coarser windows reuse their sort order.
    """
    groups = {
        f"comparable_{name}": conditioning_cols
        for name, conditioning_cols in FACTORS.items()
    }
    groups |= {
        f"alike_{name}": (*conditioning_cols, name)
        for name, conditioning_cols in FACTORS.items()
    }
    sorted_groups = sorted(groups.items(), key=lambda group: group[1], reverse=True)
    return counts_df.withColumns(
        {
            column: F.sum("calls").over(Window.partitionBy(*partition_cols, *keys)) - 1
            for column, keys in sorted_groups
        }
    )


def _smoothed_probability(
    name: str, prior: Column | float, prior_weight: float
) -> Column:
    """Return a feature's conditional probability, smoothed toward ``prior`` with ``prior_weight`` pseudocounts."""
    return (F.col(f"alike_{name}") + prior_weight * prior) / (
        F.col(f"comparable_{name}") + prior_weight
    )


def anomaly_scores(detail_df: DataFrame) -> DataFrame:
    """Return each record's ``anomaly_score``, the four surprisals it sums, and the top factor as ``main_reason``.

    Calls without a customer are scored against the global distribution. Windows run on one row per
    customer and feature combination, so their cost depends on an account's distinct combinations
    rather than its call volume. The partition count scales with these rows to keep task size stable.
    """
    features = _categorical_features()
    account = coalesce("customer_id", lit("")).alias("account")
    records = materialize(
        detail_df.select(
            "record_hash", account, *(col.alias(name) for name, col in features.items())
        )
    )
    counts_df = materialize(
        records.groupBy("account", *features).agg(count("*").alias("calls"))
    )
    global_df = _with_counts(
        counts_df.groupBy(*features)
        .agg(F.sum("calls").alias("calls"))
        .repartition("kind")
    )
    priors = {
        f"usual_{name}": _smoothed_probability(name, 1 / _POSSIBLE_VALUES, 1)
        for name in FACTORS
    }
    # Safe to broadcast: the table size is bounded by the feature cardinalities.
    priors_df = broadcast(global_df.withColumns(priors).select(*features, *priors))

    def surprisal(name: str) -> Column:
        prior = F.col(f"usual_{name}")
        return -log2(
            when(F.col("account") == "", prior).otherwise(
                _smoothed_probability(name, prior, _PRIOR_CALLS)
            )
        )

    surprisals = {f"{name}_surprise": surprisal(name) for name in FACTORS}
    num_partitions = max(
        detail_df.sparkSession.sparkContext.defaultParallelism,
        counts_df.count() // CELLS_PER_TASK + 1,
    )
    account_counts_df = _with_counts(
        counts_df.repartition(num_partitions, "account"), "account"
    )
    scored_df = account_counts_df.join(priors_df, list(features)).withColumns(
        surprisals
    )
    reasons = (
        struct(F.col(f"{name}_surprise").alias("bits"), lit(name).alias("trait"))
        for name in FACTORS
    )
    key_counts = counts_df.withColumnRenamed("calls", "count")
    return salted_join(
        records,
        scored_df,
        ["account", *features],
        spread_by="record_hash",
        counts=key_counts,
    ).select(
        "record_hash",
        nullif("account", lit("")).alias("customer_id"),
        sum(map(F.col, surprisals)).alias("anomaly_score"),
        greatest(*reasons)["trait"].alias("main_reason"),
        *surprisals,
    )
