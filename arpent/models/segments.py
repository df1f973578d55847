"""Cluster communes into housing market segments."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.operators.order_statistics import median, summarise
from arpent.operators.scratch import materialize
from arpent.rules import FLAT, HOME_TYPES

# K-means samples its initial centroids per partition. Fixed partitioning makes it reproducible on
# any cluster; there is only one point per commune, regardless of the number of sales.
_POINT_PARTITIONS = 4
_MAX_ITERATIONS = 300
_CONVERGENCE_TOLERANCE = 1e-4


def commune_segments(
    sales: DataFrame, n_segments: int = 5, min_sales: int = 5
) -> DataFrame:
    """Run k-means on price, sale count and share of flats; number segments by ascending price."""
    homes = sales.filter(
        F.col("code_type_local").isin(*HOME_TYPES) & (F.col("prix_m2") > 0)
    )
    stats = summarise(
        homes.dropna(subset="code_commune"),
        ["code_commune"],
        n_priced=F.count("*"),
        median_prix_m2=median("prix_m2"),
        flat_share=F.count_if(F.col("code_type_local") == FLAT) / F.count("*"),
    )
    stats = materialize(stats.filter(F.col("n_priced") >= min_sales))
    features = [F.log("median_prix_m2"), F.log("n_priced"), F.col("flat_share")]
    k = min(n_segments, stats.select(*features).distinct().count())
    if k < 2:
        return stats.withColumn("segment", F.lit(1))

    points = stats.withColumn("point", _standardise_features(stats, features))
    partitioned = points.repartition(_POINT_PARTITIONS, "code_commune")
    model = KMeans(k=k, seed=0, maxIter=_MAX_ITERATIONS, initSteps=3).fit(
        partitioned.sortWithinPartitions("code_commune").withColumn(
            "features", array_to_vector(F.col("point"))
        )
    )
    centroids = fit_centroids(
        points, [centroid.tolist() for centroid in model.clusterCenters()], k
    )
    # Price is the first feature, so sorting the centroids numbers them by ascending price.
    return points.select(
        *stats.columns, _nearest_centroid(sorted(centroids))["number"].alias("segment")
    )


def fit_centroids(
    points: DataFrame, centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Run Lloyd's algorithm on the `point` column until it converges with `k` non-empty clusters.

    An empty cluster is reseeded at the point farthest from its nearest centroid. Requires at least
    `k` distinct points.
    """
    mean = F.array(*(F.avg(F.col("point")[dim]) for dim in range(len(centroids[0]))))
    for _ in range(_MAX_ITERATIONS):
        clusters = (
            points.groupBy(_nearest_centroid(centroids)["number"]).agg(mean).collect()
        )
        prev_centroids, centroids = centroids, [
            centroid for _, centroid in sorted(clusters)
        ]
        if len(centroids) < k:
            distance_and_point = F.struct(
                _nearest_centroid(centroids)["distance"], "point"
            )
            centroids.append(points.agg(F.max(distance_and_point)["point"]).first()[0])
        elif np.allclose(
            centroids, prev_centroids, rtol=0, atol=_CONVERGENCE_TOLERANCE
        ):
            break
    return centroids


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the squared `distance` and 1-based `number` of the centroid nearest to `point`."""

    def build_candidate(cluster_id: int, centroid: list[float]) -> Column:
        sq_distance = sum(
            (F.col("point")[dim] - value) ** 2 for dim, value in enumerate(centroid)
        )
        return F.struct(
            sq_distance.alias("distance"), F.lit(cluster_id).alias("number")
        )

    return F.array_min(
        F.array(*(build_candidate(*pair) for pair in enumerate(centroids, start=1)))
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> Column:
    """Return an array of the features scaled to zero mean and unit variance, or 0 if constant."""
    moments = df.agg(
        *[
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        ]
    ).first()
    return F.array(
        *[
            (col - mean) / stddev if has_variance else F.lit(0.0)
            for col, (mean, stddev, has_variance) in zip(features, moments)
        ]
    )
