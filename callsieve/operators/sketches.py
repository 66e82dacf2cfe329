"""Bounded-error estimates from small mergeable sketches, for when exact results are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    broadcast,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from callsieve.functions.identity import record_key
from callsieve.functions.numbers import is_comparable
from callsieve.functions.times import utc_date
from callsieve.operators.cleaning import parsed, valid_records
from callsieve.operators.quantiles import QUINTILES, unpivot_measures
from callsieve.schema import MEASURES
from callsieve.sources.tables import create_local_dataframe
from callsieve.workspace import materialize

# HyperLogLog sketches with 2^16 registers: 64 KiB at most, and a standard error of 0.4%.
_LOG_REGISTERS = 16

# Frequent-item sketches of this size have a count error below 0.03% of the rows.
_TRACKED_CUSTOMERS = 10_000

# Per-task sketches are first merged into this many groups, to avoid merging them all in one task.
_MERGE_GROUPS = 256


def approx_quintile_outliers(detail: DataFrame, rank_error: float = 1e-4) -> DataFrame:
    """Estimate quintiles to within a relative ``rank_error``, with exact tail counts for those estimates."""
    values = materialize(detail.select(*MEASURES))
    probabilities = [k / 5 for k in range(1, len(QUINTILES) + 1)]
    measure_columns = {name: col(name).cast("double") for name in MEASURES}
    estimates = values.agg(
        *(
            approx_percentile(
                when(is_comparable(column), column),
                probabilities,
                round(1 / rank_error),
            ).alias(name)
            for name, column in measure_columns.items()
        )
    ).first()
    bounds = create_local_dataframe(
        detail.sparkSession,
        [(name, *(estimates[name] or [None] * len(QUINTILES))) for name in MEASURES],
        "column_name string, " + ", ".join(f"{name} double" for name in QUINTILES),
    )
    value = col("value")
    lower_count = count_if(value < col("p20"))
    upper_count = count_if(value > col("p80"))
    # The bounds are only two rows. The union keeps both measures in the result even if the input is empty.
    return (
        unpivot_measures(values)
        .join(broadcast(bounds), "column_name")
        .unionByName(bounds, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_if(is_comparable(value)).alias("value_count"),
            *(F.max(name).alias(name) for name in QUINTILES),
            lower_count.alias("lower_tail_count"),
            upper_count.alias("upper_tail_count"),
            (lower_count + upper_count).alias("outlier_candidate_count"),
        )
    )


def daily_customer_sketches(detail: DataFrame) -> DataFrame:
    """Aggregate the calls that have a customer into a count and a HyperLogLog customer sketch per UTC day."""
    return (
        detail.where(col("customer_id").isNotNull() & col("call_start").isNotNull())
        .groupBy(utc_date("call_start").alias("call_date"))
        .agg(
            count("*").alias("calls"),
            hll_sketch_agg("customer_id", _LOG_REGISTERS).alias("customers"),
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Return call counts and estimated distinct customers per day, per week (starting Monday) and overall."""
    periods = expr(
        "stack(3, 'day', call_date, 'week', trunc(call_date, 'week'), 'all', CAST(NULL AS DATE))"
        " AS (grain, period_start)"
    )
    total_calls = F.sum("calls")
    return (
        sketches.select("calls", "customers", periods)
        .groupBy("grain", "period_start")
        .agg(
            total_calls.alias("total_calls"),
            least(hll_sketch_estimate(hll_union_agg("customers")), total_calls).alias(
                "active_customers"
            ),
        )
    )


def duplicate_load(raw: DataFrame) -> DataFrame:
    """Count valid rows and estimate the distinct records and duplicate share per ingestion date.

    This takes one scan and shuffles only sketches, whereas deduplication shuffles every row.
    """
    key_columns = record_key().values()
    # xxhash64 skips nulls, so the fingerprint includes a null flag for each column.
    fingerprint = xxhash64(*key_columns, *(column.isNull() for column in key_columns))
    row_count = count("*")
    distinct_estimate = hll_sketch_estimate(
        hll_sketch_agg("fingerprint", _LOG_REGISTERS)
    )
    return (
        valid_records(raw)
        .select("ingestion_date", fingerprint.alias("fingerprint"))
        .groupBy("ingestion_date")
        .agg(
            row_count.alias("valid_rows"),
            least(distinct_estimate, row_count).alias("distinct_records"),
        )
        .withColumn("duplicate_share", 1 - col("distinct_records") / col("valid_rows"))
    )


def heavy_customers(raw: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find heavy hitters: customers estimated to have at least ``min_share`` of the raw rows with a customer.

    The estimation error is below 0.03% of those rows, so the default reports every customer
    with at least 0.5% and none with less than 0.4%. Only sketches are shuffled, never customer rows.
    """
    top_k = int(2 / min_share)
    if top_k > _TRACKED_CUSTOMERS // 10:
        raise ValueError(
            f"A share of {min_share} is too small for the sketch to tell apart"
        )
    customers = raw.select(
        parsed("customer_id").alias("customer_id"),
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    ).where(col("customer_id").isNotNull())
    sketches = customers.groupBy("merge_group").agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(customer_id, {_TRACKED_CUSTOMERS})").alias(
            "sketch"
        ),
    )
    # Without a grouping key, a task with no rows would emit an empty sketch, which Spark cannot write.
    merged = sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {_TRACKED_CUSTOMERS})").alias("sketch"),
    )
    return (
        merged.select(
            "total_rows", inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .where(col("count") >= min_share * col("total_rows"))
        .select(
            col("item").alias("customer_id"),
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
