"""Exact quintiles and tail counts for any number of groups of any size.

Values are first aggregated into a histogram, so equal values are combined before the shuffle. Running
totals over the histogram then give each value its rank range. No task has to hold a whole group, as it
would with Spark's exact percentile functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, isnan, lit, when
from pyspark.sql.types import NumericType

from callsieve.functions.numbers import is_comparable
from callsieve.functions.reuse import built_once
from callsieve.operators.running import running_totals
from callsieve.schema import MEASURES
from callsieve.sources.tables import create_local_dataframe

QUINTILES = ("p20", "p40", "p60", "p80")
TAIL_COUNTS = ("lower_tail_count", "upper_tail_count", "outlier_candidate_count")


def unpivot_measures(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per input row and measure, with ``id_columns``, ``column_name`` and ``value``."""
    return df.unpivot(list(id_columns), list(MEASURES), "column_name", "value")


def histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct ``value``, with its frequency in ``copies``."""
    return df.groupBy(*keys, "value").agg(F.count("*").alias("copies"))


def measure_histogram(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Build a histogram of each of the numeric ``columns``, as doubles. All appear even if ``df`` is empty."""
    numeric_columns = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    if not columns or not numeric_columns.issuperset(columns):
        raise ValueError(
            f"Choose among the numeric columns {sorted(numeric_columns)}, not {sorted(set(columns) - numeric_columns)}"
        )
    quoted_names = {name: "`" + name.replace("`", "``") + "`" for name in columns}
    doubles = df.select(
        *(
            col(quoted).cast("double").alias(name)
            for name, quoted in quoted_names.items()
        )
    )
    placeholders = create_local_dataframe(
        df.sparkSession,
        [(name, None) for name in quoted_names],
        "column_name string, value double",
    )
    return histogram(
        doubles.unpivot([], None, "column_name", "value").union(placeholders),
        ["column_name"],
    )


def rank_values(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add rank ranges to a histogram: a value's occurrences span ranks ``below + 1`` to ``through``.

    ``value_count`` is the number of ranked values in the group. Null and NaN are not ranked.
    """
    weighted = value_counts.withColumn(
        "ranked", when(is_comparable(col("value")), col("copies")).otherwise(0)
    )
    return running_totals(weighted, keys, ["value"], ["ranked"]).select(
        *keys,
        "value",
        "copies",
        (col("ranked_so_far") - col("ranked")).alias("below"),
        col("ranked_so_far").alias("through"),
        col("ranked_total").alias("value_count"),
    )


def quintile_rank(k: int, count: Column) -> Column:
    """Return the rank of the k-th quintile among ``count`` values: ceil(k * count / 5), in integer arithmetic."""
    return call_function("div", count * k + 4, lit(5))


def contains_rank(rank: Column) -> Column:
    """Check whether the rank range of a ``rank_values`` row contains ``rank``."""
    return (col("below") < rank) & (rank <= col("through"))


@built_once
def _quintile_aggregates() -> tuple[Column, ...]:
    count = col("value_count")
    value = col("value")
    is_quintile = {
        name: contains_rank(quintile_rank(k, count))
        for k, name in enumerate(QUINTILES, start=1)
    }
    lower_count = F.sum(when(is_quintile["p20"], col("below")).otherwise(0))
    upper_count = F.sum(
        when(is_quintile["p80"], count - col("through"))
        .when(isnan(value) & (count > 0), col("copies"))
        .otherwise(0)
    )
    return (
        F.max(count).alias("value_count"),
        *(
            F.max(when(condition, value)).alias(name)
            for name, condition in is_quintile.items()
        ),
        lower_count.alias("lower_tail_count"),
        upper_count.alias("upper_tail_count"),
        (lower_count + upper_count).alias("outlier_candidate_count"),
    )


def quintiles(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``value_count``, the four quintiles and the tail counts for each group of a histogram.

    A quintile is an observed value, never interpolated. The tails lie strictly below p20 and
    strictly above p80, with NaN counted in the upper tail. A group without a comparable value has null
    quintiles and zero tail counts.
    """
    return rank_values(value_counts, keys).groupBy(*keys).agg(*_quintile_aggregates())


def cut_points(value_counts: DataFrame) -> dict[str, tuple[float, ...]]:
    """Collect a histogram's quintiles by ``column_name``, omitting columns with no comparable values."""
    rows = (
        quintiles(value_counts, ["column_name"]).where(col("value_count") > 0).collect()
    )
    return {row.column_name: tuple(row[name] for name in QUINTILES) for row in rows}


def assign_band(value: Column, boundaries: Sequence[float]) -> Column:
    """Return the value's band: 1 plus the number of boundaries strictly below it; 5 for NaN, null for null."""
    band = sum(((value > boundary).cast("int") for boundary in boundaries), lit(1))
    return when(isnan(value), len(QUINTILES) + 1).when(value.isNotNull(), band)
