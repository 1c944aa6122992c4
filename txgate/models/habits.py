"""User profiles of source, amount and time of day, for source imputation and anomaly detection.

Models are tables with one row per user. They are materialized and joined with salting, so that
a high-volume user's rows are spread across many tasks.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from txgate import transactions
from txgate.functions.times import DAY, HOUR, period_number
from txgate.models.holdout import hold_out_last_week
from txgate.operators.joins import salted_join
from txgate.session import run_concurrently
from txgate.sources.tables import POSITION_COLUMNS, read_table
from txgate.sources.workspace import materialize
from txgate.transactions import MAX_AMOUNT, NO_SOURCE, SOURCES

# Weight of the population prior, as an equivalent number of the user's own transactions.
_PRIOR_WEIGHT = 2.0
_AMOUNT_BINS = MAX_AMOUNT.bit_length()
_TIME_OF_DAY_BUCKET = 4 * HOUR
_CATEGORIES = {
    "source": [*SOURCES, NO_SOURCE],
    "hour": list(range(DAY // _TIME_OF_DAY_BUCKET)),
}
# Variance floor that prevents infinite scores for users whose past amounts are all identical.
_MIN_LOG_VARIANCE = 0.01


def _count_by_category(value: Column, categories: list) -> Column:
    """Aggregate to an array with the number of rows in each category."""
    return F.array(*(F.count_if(value == category) for category in categories))


def _smoothed_proportions(counts: list[int]) -> list[float]:
    return [(count + 1) / (sum(counts) + len(counts)) for count in counts]


def impute_missing_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the source where it is null and, for evaluation, for the archive's last week.

    The prediction is the user's most frequent source in the training data. Users with little or
    no history fall back on the source distribution of the transaction's amount bin.
    """
    archive = read_table(spark, data_dir, "txn_archive")
    is_training = (
        hold_out_last_week(archive).is_training() & F.col("source").isNotNull()
    )
    amount_bin = F.floor(F.log2("amount")).alias("size")
    history = transactions.get_accepted_records(archive)
    df = materialize(
        history.select(
            *POSITION_COLUMNS, "ingest_time", "user_id", "source", amount_bin
        )
    )

    training_df = df.filter(is_training)
    source_counts = _count_by_category(F.col("source"), list(SOURCES))
    user_counts, bin_counts = run_concurrently(
        spark,
        lambda: materialize(
            training_df.groupBy("user_id").agg(source_counts.alias("own"))
        ),
        lambda: dict(training_df.groupBy("size").agg(source_counts).collect()),
    )
    priors = [
        _smoothed_proportions(bin_counts.get(i, [0] * len(SOURCES)))
        for i in range(_AMOUNT_BINS)
    ]

    def score_source(index: int, source: str) -> Column:
        prior = F.lit([proportions[index] for proportions in priors])[F.col("size")]
        weight = F.zeroifnull(F.col("own")[index]) + _PRIOR_WEIGHT * prior
        return F.struct(weight.alias("weight"), F.lit(source).alias("source"))

    best = F.greatest(*(score_source(*candidate) for candidate in enumerate(SOURCES)))
    joined = salted_join(
        df.filter(~is_training), user_counts, ["user_id"], POSITION_COLUMNS, "left"
    )
    return joined.select(
        *POSITION_COLUMNS, "source", best["source"].alias("predicted_source")
    )


def _feature_category(feature: str) -> Column:
    time_bucket = F.pmod(
        period_number("event_time", _TIME_OF_DAY_BUCKET), DAY // _TIME_OF_DAY_BUCKET
    )
    return {"source": transactions.source_label(), "hour": time_bucket}[feature]


def build_user_profiles(history: DataFrame) -> DataFrame:
    """Compute each user's transaction count, log-amount statistics and category counts.

    `scatter` is the sum of squared deviations from the user's mean log amount.
    """
    log_amount = F.log("amount")
    category_counts = (
        _count_by_category(_feature_category(feature), categories).alias(
            f"{feature}_tally"
        )
        for feature, categories in _CATEGORIES.items()
    )
    return history.groupBy("user_id").agg(
        F.count("*").alias("known"),
        F.avg(log_amount).alias("log_mean"),
        (F.var_pop(log_amount) * F.count("*")).alias("scatter"),
        *category_counts,
    )


def _build_population_profile(user_profiles: DataFrame) -> Row:
    """Compute the mean log amount, its between- and within-user variance, and category totals."""

    def sum_category_counts(feature: str) -> Column:
        counts = F.col(f"{feature}_tally")
        indexes = range(len(_CATEGORIES[feature]))
        return F.array(
            *(F.zeroifnull(F.sum(counts[index])) for index in indexes)
        ).alias(feature)

    within_variance = F.try_divide(F.sum("scatter"), F.sum(F.col("known") - 1))
    return user_profiles.agg(
        F.zeroifnull(F.avg("log_mean")).alias("mean"),
        F.zeroifnull(F.var_pop("log_mean")).alias("between"),
        F.greatest(within_variance, F.lit(_MIN_LOG_VARIANCE)).alias("within"),
        *map(sum_category_counts, _CATEGORIES),
    ).first()


def _amount_model(population: Row) -> dict[str, Column]:
    """Return the user's typical amount and the log amount's surprisal under a Student's t model."""
    count = F.col("known")
    user_weight = (
        count * population.between / (count * population.between + population.within)
    )
    posterior_mean = (
        user_weight * F.col("log_mean") + (1 - user_weight) * population.mean
    )
    dof = F.greatest(count - 1, F.lit(0)) + 2 * _PRIOR_WEIGHT
    user_variance = (F.col("scatter") + 2 * _PRIOR_WEIGHT * population.within) / dof
    variance = (
        F.greatest(user_variance, F.lit(_MIN_LOG_VARIANCE))
        + (1 - user_weight) * population.between
    )
    t_squared = (F.log("amount") - posterior_mean) ** 2 / variance
    surprisal = (dof + 1) / 2 * F.log1p(t_squared / dof)
    return {"usual_amount": F.exp(posterior_mean), "amount_surprise": surprisal}


def _category_surprisal(feature: str, population: Row) -> Column:
    """Return the log-likelihood ratio of the user's most likely category to the observed one."""
    weights = [
        F.zeroifnull(F.col(f"{feature}_tally")[index]) + _PRIOR_WEIGHT * prior
        for index, prior in enumerate(_smoothed_proportions(population[feature]))
    ]
    position = F.array_position(F.lit(_CATEGORIES[feature]), _feature_category(feature))
    return F.log(F.greatest(*weights) / F.array(*weights)[position - 1])


def score_transactions(history: DataFrame, current: DataFrame) -> DataFrame:
    """Add the surprisal, in nats, of each current transaction's amount, source and hour.

    Users with little history are scored against the population profile.
    """
    user_profiles = materialize(build_user_profiles(history))
    population = _build_population_profile(user_profiles)
    category_scores = {
        f"{name}_surprise": _category_surprisal(name, population)
        for name in _CATEGORIES
    }
    metrics = {
        "history": F.col("known"),
        **_amount_model(population),
        **category_scores,
    }
    return (
        salted_join(
            materialize(current), user_profiles, ["user_id"], current.columns, "left"
        )
        .fillna(0, ["known", "log_mean", "scatter"])
        .withColumns(metrics)
        .select(*current.columns, *metrics)
        .withColumn("score", sum(map(F.col, ("amount_surprise", *category_scores))))
    )


def score_unusual_transactions(
    spark: SparkSession, data_dir: str, threshold: float = 7.0
) -> DataFrame:
    """Score every accepted input transaction against its user's profile from the archive.

    The score is the log-likelihood ratio of the user's most typical transaction to this one.
    The default threshold flags transactions about a thousand times less likely.
    """
    current = transactions.get_accepted_records(
        transactions.read_input(spark, data_dir)
    )
    scored = score_transactions(
        transactions.read_accepted_history(spark, data_dir),
        current.select(*POSITION_COLUMNS, "user_id", "event_time", "amount", "source"),
    )
    return scored.withColumn("is_unusual", F.col("score") > threshold)
