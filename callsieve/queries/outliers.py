"""Quintile-based outlier detection for call duration and cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from callsieve.operators import outliers, trimming
from callsieve.operators.cleaning import clean
from callsieve.queries.cleaning import detail_sql, silver_detail, cleaning_cte_sql
from callsieve.sources.tables import read_raw_calls, read_table

# Must follow the cleaning CTEs. Unpivots "detail" to one row per record and measure.
MEASURED_SQL = """
measured AS (
    SELECT *, 'duration_seconds' AS column_name, duration_seconds::DOUBLE AS value FROM detail
    UNION ALL SELECT *, 'cost_usd', cost_usd FROM detail
)"""

# Values of both measures, padded with a null row each so that both appear even for empty input.
_BOTH_MEASURES_SQL = """(
    SELECT column_name, value FROM measured UNION ALL VALUES ('duration_seconds', NULL), ('cost_usd', NULL)
)"""


def quintiles_sql(relation: str, group_keys: str) -> str:
    """Build a query that computes the quintiles and tail counts of ``value`` from a sorted list per group."""
    return f"""
    SELECT
        {group_keys}, len(sorted) AS value_count,
        sorted[(value_count + 4) // 5] AS p20, sorted[(2 * value_count + 4) // 5] AS p40,
        sorted[(3 * value_count + 4) // 5] AS p60, sorted[(4 * value_count + 4) // 5] AS p80,
        len([v FOR v IN sorted IF v < p20]) AS lower_tail_count,
        len([v FOR v IN sorted IF v > p80]) + if(value_count > 0, nans, 0) AS upper_tail_count,
        lower_tail_count + upper_tail_count AS outlier_candidate_count
    FROM (
        SELECT {group_keys}, coalesce(list(value ORDER BY value) FILTER (NOT isnan(value)), []) AS sorted,
            count(*) FILTER (isnan(value)) AS nans
        FROM {relation} GROUP BY ALL
    )"""


# Must follow the cleaning CTEs.
BOUNDS_SQL = (
    f"{MEASURED_SQL}, bounds AS ({quintiles_sql(_BOTH_MEASURES_SQL, 'column_name')})"
)
_BAND_SQL = """CASE WHEN isnan(value) THEN 5
    WHEN value IS NOT NULL THEN 1 + len([q FOR q IN [p20, p40, p60, p80] IF q < value]) END"""


def quintile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration and cost quintiles, with lower and upper tail counts."""
    return outliers.quintile_outliers(silver_detail(spark, data_dir))


# Must follow a WITH clause that ends in BOUNDS_SQL.
SHOWN_BOUNDS_SQL = """
SELECT
    column_name, printf('%.6f', COLUMNS(['p20', 'p40', 'p60', 'p80']))::DOUBLE,
    lower_tail_count, upper_tail_count, outlier_candidate_count
FROM bounds
"""
QUINTILE_OUTLIERS_SQL = f"{cleaning_cte_sql()}, {BOUNDS_SQL} {SHOWN_BOUNDS_SQL}"


_LINEITEM_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def outliers_for_chosen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the outlier report on ``call_duration_minutes`` in the detail table and on the ``lineitem`` measures."""
    duration_df = outliers.outlier_report(
        silver_detail(spark, data_dir), ["call_duration_minutes"]
    )
    lineitem_df = outliers.outlier_report(
        read_table(spark, data_dir, "lineitem"), _LINEITEM_MEASURES
    )
    return duration_df.select(lit("silver_detail").alias("table_name"), "*").union(
        lineitem_df.select(lit("lineitem"), "*")
    )


_CHOSEN_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{column}' AS column_name, value::DOUBLE AS value"
    f" FROM (SELECT {column} AS value FROM {table} UNION ALL SELECT NULL)"
    for name, table, column in [
        ("silver_detail", "detail", "call_duration_minutes"),
        *(("lineitem", "lineitem", measure) for measure in _LINEITEM_MEASURES),
    ]
)
OUTLIERS_FOR_CHOSEN_COLUMNS_SQL = f"""{cleaning_cte_sql()}, chosen AS ({_CHOSEN_VALUES_SQL})
SELECT
    table_name, column_name, value_count, printf('%.6f', COLUMNS(['p20', 'p40', 'p60', 'p80']))::DOUBLE,
    lower_tail_count, upper_tail_count, outlier_candidate_count
FROM ({quintiles_sql("chosen", "table_name, column_name")})
"""


def outlier_candidate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in the lower and upper tails, with the bound that each one crosses."""
    return outliers.outlier_candidate_rows(silver_detail(spark, data_dir))


OUTLIER_CANDIDATE_ROWS_SQL = f"""{cleaning_cte_sql()}, {BOUNDS_SQL}
SELECT
    record_hash, column_name, customer_id, value,
    if(value < p20, 'lower', 'upper') AS tail, if(value < p20, p20, p80) AS bound
FROM measured JOIN bounds USING (column_name) WHERE value < p20 OR value > p80
"""


def quintiles_by_call_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quintiles and tail counts per call type, separately for domestic and international calls."""
    return outliers.quintiles_by_call_type(silver_detail(spark, data_dir))


QUINTILES_BY_CALL_TYPE_SQL = f"""{cleaning_cte_sql()}, {MEASURED_SQL}
{quintiles_sql("measured", "call_type, is_international_call, column_name")}
"""


def quintiles_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost quintiles and tail counts per customer."""
    return outliers.quintiles_by_customer(silver_detail(spark, data_dir))


QUINTILES_BY_CUSTOMER_SQL = f"""{cleaning_cte_sql()},
costs AS (SELECT customer_id, cost_usd AS value FROM detail WHERE customer_id IS NOT NULL)
{quintiles_sql("costs", "customer_id")}
"""


def quintile_band_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records for each combination of duration quintile and cost quintile."""
    return outliers.quintile_band_matrix(silver_detail(spark, data_dir))


QUINTILE_BAND_MATRIX_SQL = f"""{cleaning_cte_sql()}, {BOUNDS_SQL},
banded AS (
    SELECT record_hash, is_international_call, column_name, ({_BAND_SQL})::INTEGER AS band
    FROM measured JOIN bounds USING (column_name)
)
SELECT
    d.band AS duration_band, c.band AS cost_band, count(*) AS record_count,
    count(*) FILTER (d.is_international_call) AS international_count
FROM banded d JOIN banded c USING (record_hash)
WHERE d.column_name = 'duration_seconds' AND c.column_name = 'cost_usd' GROUP BY 1, 2
"""


def delivery_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the new delivery's duration and cost distributions against the baseline quintiles."""
    delivery_df = clean(read_raw_calls(spark, data_dir, "new_calls"))
    return outliers.distribution_drift(silver_detail(spark, data_dir), delivery_df)


DELIVERY_DISTRIBUTION_DRIFT_SQL = f"""{cleaning_cte_sql()}, {BOUNDS_SQL},
sides AS (
    SELECT false AS is_new, column_name, value FROM measured
    UNION ALL
    SELECT true, unnest(['duration_seconds', 'cost_usd']), unnest([duration_seconds::DOUBLE, cost_usd])
    FROM {detail_sql("FROM new_calls")}
),
banded AS (
    SELECT is_new, column_name, {_BAND_SQL} AS band FROM sides JOIN bounds USING (column_name) WHERE NOT isnan(value)
),
counts AS (
    SELECT column_name, band::INTEGER AS band, count(*) FILTER (NOT is_new) AS baseline_count,
        count(*) FILTER (is_new) AS new_count
    FROM (SELECT column_name, unnest([1, 2, 3, 4, 5]) AS band FROM bounds) LEFT JOIN banded USING (column_name, band)
    GROUP BY 1, 2
),
shares AS (
    SELECT *, (baseline_count + 0.5) / (sum(baseline_count) OVER w + 2.5) AS baseline_share,
        (new_count + 0.5) / (sum(new_count) OVER w + 2.5) AS new_share
    FROM counts WINDOW w AS (PARTITION BY column_name)
)
SELECT *, (new_share - baseline_share) * ln(new_share / baseline_share) AS drift FROM shares
"""


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute extreme outlier bounds per call type by trimming iteratively until convergence."""
    return trimming.trim_outliers_by_call_type(silver_detail(spark, data_dir))


ITERATIVE_OUTLIER_TRIM_SQL = f"""
WITH RECURSIVE
groups AS (
    {cleaning_cte_sql()}, {MEASURED_SQL}
    SELECT call_type, column_name, list(value ORDER BY value) AS sorted
    FROM measured WHERE isfinite(value) GROUP BY 1, 2
),
passes (call_type, column_name, value_count, remaining, lower_bound, upper_bound, rounds, settled) AS (
    SELECT call_type, column_name, len(sorted), sorted, NULL::DOUBLE, NULL::DOUBLE, -1, false FROM groups
    UNION ALL
    SELECT call_type, column_name, value_count, inside, low, high, rounds + 1, len(inside) = len(remaining)
    FROM (
        SELECT
            *, remaining[(len(remaining) + 4) // 5] AS p20, remaining[(4 * len(remaining) + 4) // 5] AS p80,
            p20 - 3 * (p80 - p20) AS low, p80 + 3 * (p80 - p20) AS high,
            [v FOR v IN remaining IF v BETWEEN low AND high] AS inside
        FROM passes WHERE NOT settled
    )
)
SELECT call_type, column_name, value_count, len(remaining) AS kept_count, lower_bound, upper_bound, rounds
FROM passes WHERE settled
"""
