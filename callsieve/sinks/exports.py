"""Parquet and CSV exports. Each write overwrites the target directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from callsieve.operators.running import running_totals
from callsieve.sinks.commits import COMPRESSION
from callsieve.sources.files import Location, literal
from callsieve.sources.tables import read_parquet

# Spreadsheet-compatible CSV (quotes are escaped by doubling), with whitespace preserved and timestamps in UTC.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def publish_parquet(df: DataFrame, path: Location) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads from the written files."""
    df.write.parquet(str(path), mode="overwrite", compression=COMPRESSION)
    return read_parquet(df.sparkSession, path, df.schema)


def publish_csv(
    df: DataFrame,
    path: Location,
    order_by: Sequence[str] = (),
    single_file: bool = False,
) -> None:
    """Write CSV files, each with a header. ``order_by`` sorts rows globally, across files in file name order.

    ``single_file`` sends all rows through one task, so use it only for small tables.
    """
    if single_file:
        df = df.repartition(1)
        df = df.sortWithinPartitions(*order_by) if order_by else df
    elif order_by:
        df = df.orderBy(*order_by)
    df.write.options(**CSV_DIALECT).csv(str(path), mode="overwrite")


def read_csv_copy(spark: SparkSession, path: Location, schema: StructType) -> DataFrame:
    """Read a ``publish_csv`` export with the given schema, failing on malformed records."""
    return spark.read.options(**CSV_DIALECT).csv(
        literal(path), schema, multiLine=True, mode="FAILFAST"
    )


def with_row_position(csv_df: DataFrame) -> DataFrame:
    """Add ``row_position``, the 1-based row number across all files, to a DataFrame from ``read_csv_copy``."""
    indexed_df = csv_df.select(
        "*",
        col("_metadata.file_name").alias("file"),
        monotonically_increasing_id().alias("sequence"),
        lit(1).alias("rows"),
    )
    numbered_df = running_totals(indexed_df, [], ["file", "sequence"], ["rows"])
    return numbered_df.select(*csv_df.columns, col("rows_so_far").alias("row_position"))
