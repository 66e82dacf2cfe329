"""SparkSession setup for the CLI entry points. The library itself accepts any session."""

from pyspark.sql import SparkSession


def get_spark_session() -> SparkSession:
    """Return the session configured by ``spark-submit``, or a local one, with the Spark UI disabled."""
    return (
        SparkSession.builder.appName("callsieve")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
