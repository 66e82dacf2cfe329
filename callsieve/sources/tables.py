"""Helpers for reading Parquet tables and creating small DataFrames from Python values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callsieve.schema import RAW_SCHEMA
from callsieve.sources.files import Location, join_path, literal


def read_parquet(
    spark: SparkSession, path: Location, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table, inferring the schema from the files if ``schema`` is not given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(literal(path))


def read_table(
    spark: SparkSession,
    data_dir: Location,
    table_name: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return read_parquet(spark, join_path(data_dir, f"{table_name}.parquet"), schema)


def read_raw_calls(
    spark: SparkSession, data_dir: Location, table_name: str = "raw_calls"
) -> DataFrame:
    """Read a table of raw call records using ``RAW_SCHEMA``."""
    return read_table(spark, data_dir, table_name, RAW_SCHEMA)


def load_paths(reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
    """Load many literal (non-glob) paths, sent to the JVM as one string to avoid per-path Py4J calls."""
    spark = reader._spark
    java_paths = (
        getattr(spark._jvm, "java.util.regex.Pattern")
        .compile("\0")
        .split("\0".join(map(literal, paths)))
    )
    return DataFrame(reader._jreader.load(java_paths), spark)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the ``uri`` of each input file of ``df``, without transferring the list to Python."""
    spark = df.sparkSession
    uris = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toSeq()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows, serialized with Arrow so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
