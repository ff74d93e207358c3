"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.months import month_diff
from tillbook.operators.customers import customer_profiles
from tillbook.sources.scratch import stage

_RFM_COLUMNS = ("recency_months", "order_count", "total_revenue")


def customer_segments(
    lines: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's RFM features and k-means ``segment``, numbered from 1 by ascending mean spend.

    Features are log-transformed and standardised so that a few wholesalers do not dominate the clustering.
    """
    profiles = stage(customer_profiles(lines))
    last_purchase = profiles.agg(F.max("last_purchase")).first()[0]
    recency = month_diff("last_purchase", F.lit(last_purchase).cast("date"))
    customers = profiles.withColumn("recency_months", recency).select(
        "customer_id", *_RFM_COLUMNS
    )
    if last_purchase is None:
        return customers.withColumn("segment", F.lit(1))

    log_features = customers.withColumn(
        "logged", array_to_vector(F.array(*map(F.log1p, _RFM_COLUMNS)))
    )
    scaled_features = (
        StandardScaler(inputCol="logged", outputCol="features", withMean=True)
        .fit(log_features)
        .transform(log_features)
    )
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    clustered = (
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005, solver="row")
        .fit(scaled_features)
        .transform(scaled_features)
    )

    mean_spend = (
        clustered.groupBy("prediction")
        .agg(F.avg("total_revenue").alias("spend"))
        .collect()
    )
    clusters_by_spend = [
        row.prediction
        for row in sorted(mean_spend, key=lambda row: (row.spend, row.prediction))
    ]
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return clustered.select("customer_id", *_RFM_COLUMNS, segment.alias("segment"))
