"""User segmentation by browsing and purchase behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count_distinct, lit

from shoptrail.functions.events import purchase_revenue, stage_counts
from shoptrail.models.features import damped
from shoptrail.models.outcome import Predictions, report
from shoptrail.storage.scratch import materialize

MEASURES = ("sessions", "views", "carts", "purchases", "revenue")


def segment_users(
    facts: DataFrame, num_segments: int = 5, seed: int = 0
) -> Predictions:
    """Cluster all users by k-means on their damped, standardised `MEASURES`.

    The quality metric is the within-segment variance as a fraction of the total variance.
    """
    users = materialize(
        facts.groupBy("user_id").agg(
            count_distinct("user_session").alias("sessions"),
            *stage_counts(),
            purchase_revenue().alias("revenue"),
        )
    )
    user_count = users.count()
    features = users.withColumn("point", array_to_vector(array(*map(damped, MEASURES))))
    scaler = StandardScaler(withMean=True, inputCol="point", outputCol="features")
    if user_count < 2 or not (scaler_model := scaler.fit(features)).std.numNonzeros():
        single_segment = users.withColumn("segment", lit(0))
        return report("user segments", single_segment, {"variance_left": None})

    scaled = scaler_model.transform(features)
    # The block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01, solver="row")
    model = k_means.setPredictionCol("segment").fit(scaled)
    variance_ratio = model.summary.trainingCost / (
        (user_count - 1) * scaler_model.std.numNonzeros()
    )
    segmented = model.transform(scaled).select(*users.columns, "segment")
    return report("user segments", segmented, {"variance_left": float(variance_ratio)})
