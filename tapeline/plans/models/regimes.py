"""Cluster the trading hours of listed markets into regimes."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.amounts import exact_sum, ratio
from tapeline.functions.times import HOUR
from tapeline.plans.market.trades import bought, clean_trades, aggregate_by_period
from tapeline.plans.models.fitting import with_feature_vector
from tapeline.session import reliable_checkpoint

# Restart k-means with a new seed if within-cluster variance exceeds this fraction of the total.
_GOOD_FIT_THRESHOLD = 0.55
_MAX_STARTS = 6


def cluster_market_regimes(
    curated: DataFrame, markets: DataFrame, num_regimes: int = 4
) -> DataFrame:
    """Run k-means on each market hour's standardised activity, price range and taker buy share."""
    features = {
        "log_trades": F.log(F.count("*")),
        "log_range": F.log(ratio(F.max("price"), F.min("price"))),
        "buy_share": ratio(exact_sum(bought()), exact_sum("quantity")),
    }
    all_hours = aggregate_by_period(
        clean_trades(curated), HOUR, "hour_start", **features
    )
    listed_hours = reliable_checkpoint(all_hours.join(markets, "symbol", "left_semi"))
    row_count = listed_hours.count()
    if not row_count:
        return listed_hours.withColumn("regime", F.lit(0))

    assembled = with_feature_vector(listed_hours, list(features))
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True).fit(
        assembled
    )
    scaled = scaler.transform(assembled)
    total_sum_squares = (row_count - 1) * sum(1 for std in scaler.std if std > 0)
    return (
        _fit_kmeans(scaled, num_regimes, total_sum_squares)
        .transform(scaled)
        .select(*listed_hours.columns, "regime")
    )


def _fit_kmeans(
    df: DataFrame, num_regimes: int, total_sum_squares: float
) -> KMeansModel:
    kmeans = KMeans(
        featuresCol="scaled",
        predictionCol="regime",
        k=num_regimes,
        tol=0.005,
        maxIter=60,
    )
    models = []
    for seed in range(_MAX_STARTS):
        models.append(kmeans.setSeed(seed).fit(df))
        summary = models[-1].summary
        if (
            all(summary.clusterSizes)
            and summary.trainingCost <= _GOOD_FIT_THRESHOLD * total_sum_squares
        ):
            break
    return min(
        models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost)
    )
