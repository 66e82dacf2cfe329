"""Running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
)

from callsieve.operators.joins import null_safe_join
from callsieve.workspace import materialize


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add ``X_so_far`` (including the current row) and ``X_total`` for each column X in ``sum_columns``.

    ``keys`` and ``order_by`` together must uniquely identify a row, and ``sum_columns`` must not contain nulls.

    A window over ``keys`` would send a whole group to one task. Instead, the rows are evenly
    range-partitioned, the window runs within each partition, and groups that span partitions are
    corrected with the sums from their other partitions. The partitioned data is materialized because
    Spark samples to choose the range boundaries, and both reads must see the same partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]
    partition_sums = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    offsets = (
        _window_totals(partition_sums, keys, ["_slice"], sum_columns)
        .withColumn("_slices", count("*").over(Window.partitionBy(*keys)))
        .where(col("_slices") > 1)
        .select(
            *partition_keys,
            *(
                (col(f"{name}_so_far") - col(name)).alias(f"_{name}_before")
                for name in sum_columns
            ),
            *(
                (col(f"{name}_total") - col(name)).alias(f"_{name}_elsewhere")
                for name in sum_columns
            ),
        )
    )
    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    joined = null_safe_join(
        _window_totals(partitioned, partition_keys, order_by, sum_columns),
        broadcast(offsets),
        partition_keys,
        "left",
    )
    offset_columns = {f"{name}_so_far": f"_{name}_before" for name in sum_columns} | {
        f"{name}_total": f"_{name}_elsewhere" for name in sum_columns
    }
    return joined.withColumns(
        {
            total: col(total) + coalesce(offset, lit(0))
            for total, offset in offset_columns.items()
        }
    ).drop("_slice", *offset_columns.values())


def _window_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {f"{name}_so_far": F.sum(name).over(running_window) for name in sum_columns}
        | {f"{name}_total": F.sum(name).over(full_window) for name in sum_columns}
    )
