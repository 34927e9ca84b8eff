"""Segment users by account size with k-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.lineage import materialize_with_metrics

# With few distinct points, k-means|| can leave a cluster empty. Retry with random init, which picks distinct points.
_INIT_MODES = ("k-means||", "random", "random", "random")


def segment(
    profiles: DataFrame, count_cols: Sequence[str], num_segments: int
) -> DataFrame:
    """Add a ``segment`` column, numbered from the smallest accounts to the largest.

    Counts span many orders of magnitude, so they are log-transformed and standardised before clustering.
    """
    log_counts = {name: F.log1p(F.greatest(name, F.lit(0))) for name in count_cols}
    profiles, stats = materialize_with_metrics(
        profiles,
        **{f"mean_{name}": F.avg(value) for name, value in log_counts.items()},
        **{f"spread_{name}": F.stddev_pop(value) for name, value in log_counts.items()},
    )
    features = F.array(
        *(
            (log_counts[name] - (stats[f"mean_{name}"] or 0.0))
            / (stats[f"spread_{name}"] or 1.0)
            for name in count_cols
        )
    )

    # Deduplicate identical points, such as the many empty accounts, and weight each by its count.
    points, point_metrics = materialize_with_metrics(
        profiles.groupBy(features.alias("point")).count()
    )
    num_clusters = min(num_segments, point_metrics["rows"])
    if num_clusters < 2:
        return profiles.withColumn("segment", F.lit(0))
    model = _fit(points.withColumn("features", array_to_vector("point")), num_clusters)

    sort_keys = [
        (centroid.sum(), index) for index, centroid in enumerate(model.clusterCenters())
    ]
    segment_by_cluster = F.lit([sorted(sort_keys).index(key) for key in sort_keys])
    predictions = model.transform(
        profiles.withColumn("features", array_to_vector(features))
    )
    return predictions.select(
        *profiles.columns, segment_by_cluster[F.col("prediction")].alias("segment")
    )


def _fit(points: DataFrame, num_clusters: int) -> KMeansModel:
    for seed, init_mode in enumerate(_INIT_MODES):
        model = KMeans(
            k=num_clusters, weightCol="count", initMode=init_mode, seed=seed, tol=0.01
        ).fit(points)
        if all(model.summary.clusterSizes):
            break
    return model
