"""Ad performance models: clustering and spend elasticity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import safe_divide
from martwright.plans.ads import AD_KEY
from martwright.sources.scratch import materialize

_FEATURE_COLUMNS = ("log_ctr", "log_cpm")


def ad_segments(
    spend: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Cluster USD-billed ads by log click-through rate (CTR) and log cost per thousand impressions (CPM)."""
    metrics = ("spend_amt", "impression_qty", "click_qty")
    ad_features = materialize(
        spend.filter(F.col("currency_iso_code") == "USD")
        .dropna(subset=["ad_id", *metrics])
        .groupBy(*AD_KEY)
        .agg(*(F.sum(name).cast("double").alias(name) for name in metrics))
        .filter(F.least(*metrics) > 0)
        .select(
            *AD_KEY,
            F.ln(safe_divide("click_qty", "impression_qty")).alias("log_ctr"),
            F.ln(1000 * safe_divide("spend_amt", "impression_qty")).alias("log_cpm"),
        )
    )
    centroid_distances = (
        F.struct(
            F.hypot(F.col("log_ctr") - log_ctr, F.col("log_cpm") - log_cpm).alias(
                "distance"
            ),
            F.lit(cluster_id).alias("segment"),
            F.lit(log_ctr).alias("centre_log_ctr"),
            F.lit(log_cpm).alias("centre_log_cpm"),
        )
        for cluster_id, (log_ctr, log_cpm) in enumerate(
            _fit_centroids(ad_features, num_clusters, num_runs)
        )
    )
    clustered = ad_features.withColumn(
        "nearest", F.array_min(F.array(*centroid_distances))
    )
    return clustered.select(*ad_features.columns, "nearest.*").drop("distance")


def _fit_centroids(
    ad_features: DataFrame, num_clusters: int, num_runs: int
) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run, sorted by ascending CTR."""
    if ad_features.isEmpty():
        return [[0.0, 0.0]]
    vectors = ad_features.select(
        array_to_vector(F.array(*_FEATURE_COLUMNS)).alias("features")
    )
    models = (
        KMeans(k=num_clusters, seed=seed, tol=1e-2).fit(vectors)
        for seed in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def estimate_spend_elasticity(spend: DataFrame, min_days: int = 10) -> DataFrame:
    """Regress log clicks on log daily spend per campaign by least squares; a slope below 1 means diminishing returns."""
    campaign_key = ["campaign_id", "currency_iso_code"]
    daily_totals = (
        spend.dropna(subset=["spend_amt", "click_qty"])
        .groupBy(*campaign_key, "ad_spend_time")
        .agg(F.sum("spend_amt").alias("spend"), F.sum("click_qty").alias("clicks"))
        .filter((F.col("spend") > 0) & (F.col("clicks") > 0))
    )
    x, y = F.ln("spend"), F.ln("clicks")
    regressions = daily_totals.groupBy(*campaign_key).agg(
        F.count("*").cast("int").alias("day_count"),
        F.regr_slope(y, x).alias("elasticity"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r_squared"),
        ((F.min("spend") < F.max("spend")) & (F.min("clicks") < F.max("clicks"))).alias(
            "varies"
        ),
    )
    return regressions.filter((F.col("day_count") >= min_days) & F.col("varies")).drop(
        "varies"
    )
