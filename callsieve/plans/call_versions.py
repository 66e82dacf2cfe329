"""Maintain a table of each call's latest version as corrections and redeliveries arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, struct, unhex, when
from pyspark.sql.types import StructType

from callsieve.operators.cleaning import records_with_field, with_record_hash
from callsieve.operators.versions import CALL_KEY, VERSION_COLUMNS, latest_versions
from callsieve.plans.lookup import call_day, split_new_and_candidate_rows
from callsieve.schema import DETAIL_SCHEMA, RAW_SCHEMA
from callsieve.sinks.commits import INSERT, UPSERT, KeyedTable
from callsieve.sources.files import Location


class CallVersions:
    """Table with one row per call. A late-arriving older version never overwrites a newer one."""

    def __init__(self, spark: SparkSession, folder: Location):
        schema = StructType([DETAIL_SCHEMA[name] for name in VERSION_COLUMNS])
        self.table = KeyedTable(spark, folder, schema, CALL_KEY, call_day())

    def load(self, raw_df: DataFrame) -> None:
        """Insert new calls and update existing calls when the incoming version is newer."""
        records_df = (
            records_with_field(raw_df, "call_id")
            .dropna(subset=list(CALL_KEY))
            .select(*RAW_SCHEMA.names)
        )
        new_df, candidates_df, stored_df = split_new_and_candidate_rows(
            records_df, self.table, CALL_KEY
        )
        version = struct("ingestion_date", "record_hash")
        change_type = when(col("stored").isNull(), INSERT).when(
            version > col("stored"), UPSERT
        )
        changes_df = (
            latest_versions(with_record_hash(candidates_df))
            .join(
                stored_df.select(*CALL_KEY, version.alias("stored")),
                list(CALL_KEY),
                "left",
            )
            .select(*VERSION_COLUMNS, change_type.alias("change"))
            .dropna(subset="change")
            .unionByName(
                with_record_hash(new_df).select(
                    *VERSION_COLUMNS, lit(INSERT).alias("change")
                )
            )
        )
        # Shuffle the hash to its date partition as binary, which is half the size of the hex string.
        packed_df = changes_df.withColumn("record_hash", unhex("record_hash"))
        self.table.commit(
            packed_df, derived={"record_hash": lower(F.hex("record_hash"))}
        )

    def read(self) -> DataFrame:
        return self.table.read()
