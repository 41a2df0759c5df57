"""Cluster buyers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import map_concurrently

NUM_SEGMENTS = 4

# k-means can converge to a poor local optimum, so fit several seeds and keep the best model.
_SEEDS = (1, 2, 3, 4)
# Features whose standard deviation is at most this are treated as constant and dropped.
_EPSILON = 1e-9


def segment_buyers(buyers: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add ``segment`` to the ``buyer_totals`` output using k-means on standardised log features."""
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in ("recency_days", "frequency", "monetary")
    ]
    feature_stats = buyers.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, feature_stats, strict=True)
        if stddev and stddev > _EPSILON
    ]
    if not scaled_features:
        return buyers.withColumn("segment", F.lit(0))
    training_data = buyers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    def fit_model(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=60, tol=2e-3, predictionCol="segment"
        )
        return kmeans.fit(training_data)

    models = map_concurrently(buyers.sparkSession, fit_model, _SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training_data).drop("features")
