"""k-means with multiple restarts to reduce sensitivity to initialization."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from padron.session import run_concurrently


def fit_best_k_means(
    df: DataFrame, k: int, n_init: int = 3, **kmeans_params
) -> KMeansModel:
    """Fit k-means on `features` with several seeds concurrently; return the lowest-cost model."""
    estimators = [
        KMeans(k=k, seed=seed, tol=1e-3, **kmeans_params) for seed in range(n_init)
    ]
    models = run_concurrently(
        df.sparkSession, [partial(kmeans.fit, df) for kmeans in estimators]
    )
    return min(models, key=lambda model: model.summary.trainingCost)
