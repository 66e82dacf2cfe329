"""Predict which records need review, using logistic regression trained on past review outcomes."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from callsieve.functions.numbers import finite_or_null
from callsieve.functions.parsing import parse_code
from callsieve.models.features import (
    effective_duration_seconds,
    log_bucket,
    route,
    row_role,
    zone,
)
from callsieve.operators.cleaning import (
    deduplicate,
    valid_records,
    with_derived_columns,
)
from callsieve.operators.quality import time_inconsistency_flags
from callsieve.schema import RECORD_FIELDS
from callsieve.workspace import materialize

# L2 regularization strength, as a number of pseudo-observations that shrink every weight toward zero.
_PRIOR_STRENGTH = 2.0


def labelled_detail(reviewed: DataFrame) -> DataFrame:
    """Build the call detail from raw rows, adding a ``label`` derived from ``record_status``.

    The label is 1 if any duplicate of the record is marked REVIEW, else 0 if any is marked OK, else null.
    """
    status = parse_code("record_status")
    labelled = reviewed.withColumn(
        "label", when(status == "REVIEW", 1).when(status == "OK", 0)
    )
    return with_derived_columns(
        deduplicate(valid_records(labelled), F.max("label").alias("label"))
    )


def _features() -> dict[str, Column]:
    """Return binary, categorical and bucketed numeric features derived from the ten record fields."""
    cost = finite_or_null(col("cost_usd"))
    cost_bucket = least(log_bucket(F.abs(cost) * 100), lit(14))
    duration_bucket = least(log_bucket(effective_duration_seconds()), lit(16))
    flags = {
        f"no_{field}": col(field).isNull() for field in RECORD_FIELDS
    } | time_inconsistency_flags()
    flags["credit"] = coalesce(cost < 0, lit(False))
    return {name: flag.cast("double") for name, flag in flags.items()} | {
        "type": col("call_type"),
        "zone": zone(),
        "route": route(),
        "cost_level": cost_bucket / 4,
        "high_cost_level": greatest(cost_bucket - 5, lit(0)) / 2,
        "duration_level": duration_bucket / 8,
    }


def review_scores(labelled: DataFrame, test_start_date: date) -> DataFrame:
    """Return each record's ``label``, ``row_role`` and ``review_probability``.

    The model is trained only on labelled records ingested before ``test_start_date``. If either class
    is missing from them, all records get the same probability. Records with the same features and label
    are aggregated into one weighted example, so the cost per iteration does not grow with the data.
    """
    features = _features()
    output_cols = ["record_hash", "label", "row_role"]
    records = materialize(
        labelled.select(
            "record_hash",
            "label",
            row_role(col("label").isNotNull(), test_start_date, "unlabelled").alias(
                "row_role"
            ),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    training_examples = materialize(
        records.where(col("row_role") == "train").groupBy("label", *features).count()
    )
    label_counts = dict(training_examples.groupBy("label").sum("count").collect())
    train_count = sum(label_counts.values())
    if len(label_counts) < 2:
        return records.select(
            *output_cols,
            lit((label_counts.get(1, 0) + 1) / (train_count + 2)).alias(
                "review_probability"
            ),
        )

    hasher = FeatureHasher(
        numFeatures=1 << 14, inputCols=list(features), outputCol="features"
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_STRENGTH / train_count,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    predictions = estimator.fit(hasher.transform(training_examples)).transform(
        hasher.transform(records)
    )
    return predictions.select(
        *output_cols, vector_to_array("probability")[1].alias("review_probability")
    )
