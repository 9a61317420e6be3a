"""Cluster users into segments by activity and spending."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, lit, stddev_pop, struct

from shopstrata.learning.classifier import PredictionResult, log_scale, reported
from shopstrata.operators.rows import filter_not_null
from shopstrata.operators.users import summarize_events
from shopstrata.sources import files
from shopstrata.sources.export import Export
from shopstrata.sources.scratch import staged
from shopstrata.sources.warehouse import Warehouse

_MODEL_NAME = "user_segments"
_FEATURE_COLUMNS = ("total_clicks", "total_orders", "total_revenue")


def segment_users(
    warehouse: Warehouse, user_summary: DataFrame, segments: int = 5, attempts: int = 1
) -> PredictionResult:
    """Cluster users with a non-null ID using k-means on their standardized, log-scaled totals.

    Saves the scaling statistics with the cluster centroids. Reports the unexplained variance:
    the within-cluster share of the total variance.
    """
    with staged(
        filter_not_null(user_summary, "user_id").select("user_id", *_FEATURE_COLUMNS)
    ) as users:
        if users.isEmpty():
            empty_df = warehouse.save(
                f"ml.{_MODEL_NAME}", users.withColumn("segment", lit(0))
            )
            return reported(_MODEL_NAME, empty_df)

        model_dir = warehouse.new_model_folder(_MODEL_NAME)
        scaling_df = _compute_scaling_stats(users)
        files.write_parquet(scaling_df, f"{model_dir}/scaling")
        scaling_stats = (
            warehouse.spark.read.schema(scaling_df.schema)
            .parquet(f"{model_dir}/scaling")
            .first()
        )
        scaled_features = [
            (
                (log_scale(name) - stats.mean) / stats.deviation
                if stats.deviation
                else lit(0.0)
            )
            for name, stats in zip(_FEATURE_COLUMNS, scaling_stats, strict=True)
        ]
        features_df = users.withColumn(
            "features", array_to_vector(array(*scaled_features))
        )

        estimator = KMeans(k=segments, predictionCol="segment", maxIter=100, tol=0.005)
        candidate_models = [
            estimator.setSeed(seed).fit(features_df) for seed in range(attempts)
        ]
        model = min(
            candidate_models, key=lambda candidate: candidate.summary.trainingCost
        )
        model.save(f"{model_dir}/centres")

        saved_df = warehouse.save(
            f"ml.{_MODEL_NAME}", model.transform(features_df).drop("features")
        )
        total_sum_of_squares = users.count() * sum(
            1 for stats in scaling_stats if stats.deviation
        )
        unexplained_variance = (
            model.summary.trainingCost / total_sum_of_squares
            if total_sum_of_squares
            else 0.0
        )
        return reported(
            _MODEL_NAME, saved_df, unexplained_variance=unexplained_variance
        )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each user's totals and assigned segment."""
    export = Export(spark, data_dir)
    summary = summarize_events(export.click_events(), export.order_events())
    return segment_users(Warehouse.scratch(spark), summary).rows


def _compute_scaling_stats(users: DataFrame) -> DataFrame:
    """Return one row with the mean and population standard deviation of each log-scaled feature."""
    log_features = {name: log_scale(name) for name in _FEATURE_COLUMNS}
    return users.agg(
        *(
            struct(
                avg(value).alias("mean"), stddev_pop(value).alias("deviation")
            ).alias(name)
            for name, value in log_features.items()
        )
    )
