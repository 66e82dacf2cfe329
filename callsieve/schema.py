"""Field names and schemas for the call record tables."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The ten fields of a call record, in the order in which they are delivered and hashed.
RECORD_FIELDS = (
    "call_id",
    "customer_id",
    "call_start",
    "call_end",
    "duration_seconds",
    "call_type",
    "origin_country",
    "destination_country",
    "cost_usd",
    "ingestion_date",
)

# A record is incomplete if any of these fields is missing.
CRITICAL_FIELDS = tuple(name for name in RECORD_FIELDS if name != "ingestion_date")

# Fields that remain strings after normalization.
TEXT_FIELDS = (
    "call_id",
    "customer_id",
    "call_type",
    "origin_country",
    "destination_country",
)

# Numeric fields used in the quintile and outlier reports.
MEASURES = ("duration_seconds", "cost_usd")

RAW_SCHEMA = StructType(
    [StructField(name, StringType()) for name in (*RECORD_FIELDS, "source_file")]
)

DETAIL_SCHEMA = (
    StructType()
    .add("record_hash", StringType(), nullable=False)
    .add("source_file", StringType(), nullable=False)
    .add("call_id", StringType())
    .add("customer_id", StringType())
    .add("customer_id_is_null", BooleanType(), nullable=False)
    .add("call_start", TimestampType())
    .add("call_end", TimestampType())
    .add("duration_seconds", LongType())
    .add("call_duration_minutes", DoubleType())
    .add("call_type", StringType())
    .add("origin_country", StringType())
    .add("destination_country", StringType())
    .add("is_international_call", BooleanType())
    .add("cost_usd", DoubleType())
    .add("ingestion_date", DateType())
)

CUSTOMER_AGGREGATE_SCHEMA = (
    StructType()
    .add("customer_id", StringType(), nullable=False)
    .add("total_calls", LongType(), nullable=False)
    .add("total_duration_minutes", DoubleType())
    .add("total_cost", DoubleType())
)
