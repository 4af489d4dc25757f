"""Style clusters of funds from standardised risk and return metrics.

MLlib's k-means does the heavy lifting; a few Lloyd steps in DataFrame
expressions then make the result a verified fixed point: every cluster is
non-empty, each centroid is its members' mean, and every fund sits in a
cluster with the nearest centroid.  Only the k centroids (k x features
numbers) ever reach the Spark driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STYLE_FEATURES = ["cagr", "sharpe_ratio", "max_drawdown", "tracking_error", "beta"]


#: Far more rounds than clusters need to settle; past them the job fails rather than return an unsettled result.
MAX_ROUNDS = 1000


def standardise(df: DataFrame, features: list[str]) -> DataFrame:
    """(value - mean) / population sd over all rows; 0 where the sd is 0.

    The input is one row per fund, so the whole-table window is over
    reduced data.
    """
    everyone = Window.partitionBy()
    cols = []
    for f in features:
        sd = F.stddev_pop(f).over(everyone)
        cols.append(F.when(sd > 0, (F.col(f) - F.avg(f).over(everyone)) / sd).otherwise(F.lit(0.0)).alias(f"z_{f}"))
    return df.select("amfi_code", *cols)


def _sq_dist(center: list[float], zcols: list[str]) -> Column:
    total = None
    for c, v in zip(zcols, center):
        term = F.pow(F.col(c) - F.lit(float(v)), 2)
        total = term if total is None else total + term
    return total


def _assign(points: DataFrame, centers: list[list[float]], zcols: list[str]) -> DataFrame:
    dists = [_sq_dist(c, zcols) for c in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    cluster = None
    for i, d in enumerate(dists):
        cluster = F.when(d == best, F.lit(i)) if cluster is None else cluster.when(d == best, F.lit(i))
    return points.withColumn("cluster", cluster.cast("int")).withColumn("distance", best)


def style_clusters(metrics: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster number (0..k-1) and squared distance to its centroid per fund."""
    complete = metrics.dropna(subset=STYLE_FEATURES)
    points = standardise(complete, STYLE_FEATURES).cache()
    zcols = [f"z_{f}" for f in STYLE_FEATURES]
    if points.count() <= k:
        # No more funds than clusters: each fund is its own cluster.
        own = F.row_number().over(Window.orderBy("amfi_code")) - 1
        return points.select("amfi_code", own.cast("int").alias("cluster"), F.lit(0.0).alias("distance"))
    vec = VectorAssembler(inputCols=zcols, outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = _assign(points, centers, zcols)
    for _ in range(MAX_ROUNDS):
        stats = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in zcols]).collect()
        means = {r["cluster"]: [r[c] for c in zcols] for r in stats}
        if len(means) < len(centers):
            # Reseed an empty cluster at the fund farthest from its centroid.
            far = assigned.orderBy(F.col("distance").desc(), "amfi_code").select(*zcols).first()
            empty = [i for i in range(len(centers)) if i not in means]
            for i in range(len(centers)):
                centers[i] = means.get(i, centers[i])
            centers[empty[0]] = [float(far[c]) for c in zcols]
            assigned = _assign(points, centers, zcols).cache()
            continue
        new_centers = [means[i] for i in range(len(centers))]
        reassigned = _assign(points, new_centers, zcols).cache()
        moved = reassigned.join(assigned.select("amfi_code", F.col("cluster").alias("_old")), "amfi_code").where(
            F.col("cluster") != F.col("_old")
        )
        centers = new_centers
        settled = moved.isEmpty()
        assigned = reassigned
        if settled:
            return assigned.select("amfi_code", "cluster", "distance")
    raise RuntimeError(f"clusters still change after {MAX_ROUNDS} rounds")
