"""K-means segmentation, for example of suppliers by their KPIs."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 7
MAX_ITERATIONS = 100

# K-means has converged when the centroids move less than this many standard deviations.
TOLERANCE = 0.005


def with_segment(
    df: DataFrame, measures: Sequence[str], num_segments: int
) -> DataFrame:
    """Add ``segment``, the k-means cluster of the standardized ``measures``, which must not be null.

    Segments are numbered from 0 by descending mean of the first measure. ``df`` is scanned several times.
    """
    stats = df.agg(
        *[
            F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
            for name in measures
        ]
    ).first()
    if all(stddev is None for _, stddev in stats):
        return df.withColumn("segment", F.lit(0))
    z_scores = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(measures, stats, strict=True)
    ]
    features_df = df.withColumn("features", array_to_vector(F.array(*z_scores)))
    # One initialization step per segment finds enough distinct centroids even with very few points.
    model = KMeans(
        k=num_segments,
        initSteps=num_segments,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        seed=SEED,
    ).fit(features_df)
    centroids = model.clusterCenters()
    ranked_clusters = sorted(
        range(len(centroids)), key=lambda cluster: tuple(-centroids[cluster])
    )
    segment_by_cluster = F.lit(
        [ranked_clusters.index(cluster) for cluster in range(len(centroids))]
    )
    return model.transform(features_df).select(
        *df.columns, F.get(segment_by_cluster, "prediction").alias("segment")
    )
