"""Customer segmentation by k-means clustering of usage totals."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    lit,
    log1p,
    stddev_pop,
    when,
)

from callsieve.functions.numbers import finite_or_null
from callsieve.workspace import run_concurrently, materialize

TOTAL_COLUMNS = ("total_calls", "total_duration_minutes", "total_cost")


def customer_segments(
    totals: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add ``segment`` to customer totals, numbered from lowest to highest usage.

    Customers are clustered on their standardized log totals. The segment is null unless all of
    a customer's totals are finite and non-negative.
    """
    totals = materialize(totals)
    is_eligible = coalesce(
        reduce(
            and_,
            (finite_or_null(col(name).cast("double")) >= 0 for name in TOTAL_COLUMNS),
        ),
        lit(False),
    )
    log_totals = [log1p(name) for name in TOTAL_COLUMNS]
    stats = (
        totals.where(is_eligible)
        .agg(array(*map(avg, log_totals)), array(*map(stddev_pop, log_totals)))
        .first()
    )
    if None in stats[0]:
        return totals.withColumn("segment", lit(None).cast("int"))

    features = [
        (value - mean) / (stddev or 1.0)
        for value, mean, stddev in zip(log_totals, *stats, strict=True)
    ]
    points = totals.where(is_eligible).select(array(*features).alias("point"))
    centroids = sorted(_fit_centroids(points, num_segments, num_runs), key=sum)
    distances = array(
        *(
            sum((x - float(c)) ** 2 for x, c in zip(features, centroid, strict=True))
            for centroid in centroids
        )
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return totals.withColumn("segment", when(is_eligible, nearest_index.cast("int")))


def _fit_centroids(
    points: DataFrame, num_segments: int, num_runs: int
) -> list[Sequence[float]]:
    """Return the centroids of the lowest-cost k-means run, since a single run can waste a centroid on an outlier.

    With at most ``num_segments`` distinct points, where Spark's k-means fails, return the points themselves.
    """
    distinct_points = points.distinct().take(num_segments + 1)
    if len(distinct_points) <= num_segments:
        return [row.point for row in distinct_points]
    vectors = points.select(array_to_vector("point").alias("features"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, maxIter=100, tol=5e-3).fit(vectors)

    models = run_concurrently(
        points.sparkSession, *(partial(fit, seed) for seed in range(num_runs))
    )
    return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()
