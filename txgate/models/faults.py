"""Predict per-user reject rates and cluster users by error profile to find faulty clients."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate import transactions
from txgate.models.holdout import hold_out_last_week
from txgate.operators import rules
from txgate.sources.tables import read_table
from txgate.sources.workspace import materialize
from txgate.transactions import (
    DEFAULT_VALIDATION_CONFIG,
    deduplicate_archive,
    read_archive,
)

_PROFILES_PER_TASK = 200_000


def cluster_fault_profiles(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 4,
    min_rejected: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Cluster users with k-means on the fraction of their rejected records with each error code."""
    records = read_archive(spark, data_dir).filter(transactions.has_user())
    _, rejected = rules.split_by_validity(transactions.check(records))
    error_codes = rules.split_reason("error_reason")
    code_fractions = (
        F.count_if(F.array_contains(error_codes, rule.code)) / F.count("*")
        for rule in DEFAULT_VALIDATION_CONFIG.rules()
    )
    users = materialize(
        deduplicate_archive(rejected, "user_id", "error_reason")
        .groupBy("user_id")
        .agg(F.count("*").alias("rejected"), F.array(*code_fractions).alias("profile"))
        .filter(F.col("rejected") >= min_rejected)
    )
    profiles = users.groupBy("profile").agg(F.count("*").alias("users"))
    num_profiles = profiles.count()
    if num_profiles < 2:
        return users.select("user_id", "rejected", F.lit(0).alias("cluster_id"))

    # Seeded sampling depends on partitioning and row order, so make both deterministic.
    num_partitions = num_profiles // _PROFILES_PER_TASK + 1
    training_df = profiles.repartition(num_partitions, "profile").sortWithinPartitions(
        "profile"
    )
    features = {"features": array_to_vector(F.col("profile"))}
    kmeans = KMeans(
        k=clusters, seed=seed, weightCol="users", predictionCol="cluster_id"
    )
    model = kmeans.fit(training_df.withColumns(features))
    return model.transform(users.withColumns(features)).select(
        "user_id", "rejected", "cluster_id"
    )


def predict_user_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's reject rate in the archive's last week from earlier validation results.

    A user's observed rate is shrunk towards a beta prior fitted to all users. Users with no
    history get the prior mean.
    """
    holdout = hold_out_last_week(read_table(spark, data_dir, "txn_archive"))
    validated = transactions.check(
        read_archive(spark, data_dir).filter(transactions.has_user())
    )
    is_training = F.col("is_past")
    is_rejected = ~F.col("is_valid")
    user_counts = materialize(
        deduplicate_archive(
            validated, "user_id", "is_valid", holdout.is_training().alias("is_past")
        )
        .groupBy("user_id")
        .agg(
            F.count_if(is_training).alias("past_records"),
            F.count_if(is_training & is_rejected).alias("past_rejected"),
            F.count_if(~is_training).alias("records"),
            F.count_if(~is_training & is_rejected).alias("rejected"),
        )
    )
    mean, strength = _fit_beta_prior(user_counts.filter(F.col("past_records") > 0))
    predicted_rate = (F.col("past_rejected") + mean * strength) / (
        F.col("past_records") + strength
    )
    return user_counts.filter(F.col("records") > 0).select(
        "user_id", "records", "rejected", predicted_rate.alias("predicted_rate")
    )


def _fit_beta_prior(user_counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (in records) by the method of moments over users."""
    records = F.col("past_records").cast("double")
    rejected = F.col("past_rejected").cast("double")
    rate = rejected / records
    # Unbiased estimator of the square of a user's true rate; requires at least two records.
    squared_rate = F.try_divide(rejected * (rejected - 1), records * (records - 1))
    moments = user_counts.agg(
        F.avg(rate), F.avg(F.when(records > 1, rate)), F.avg(squared_rate)
    ).first()
    mean, first_moment, second_moment = (moment or 0.0 for moment in moments)
    variance = max(second_moment - first_moment**2, 1e-4)
    return mean, max(mean * (1 - mean) / variance - 1, 1.0)
