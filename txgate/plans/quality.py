"""Data quality reports on validation failures, their frequency and their origin."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from txgate import transactions
from txgate.functions.json_text import get_field_types
from txgate.functions.numbers import sum_if
from txgate.functions.text import fold_label, null_if_empty, shape
from txgate.functions.times import HOUR, floor_time, parse_utc
from txgate.operators import rules
from txgate.operators.joins import join_summary
from txgate.operators.ranking import most_frequent, top_per_group
from txgate.sources.tables import (
    POSITION_COLUMNS,
    ingest_date,
    read_log,
    first_and_last_seen,
)
from txgate.sources.workspace import materialize
from txgate.transactions import (
    FIELDS,
    PAYLOAD_FIELD_TYPES,
    SOURCES,
    DEFAULT_VALIDATION_CONFIG,
    count_distinct_records,
    deduplicate_archive,
    read_archive,
    read_input,
)


def rule_hits_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures, single-rule failures and affected users per hour and validation rule."""
    validated_df = transactions.check(read_input(spark, data_dir))
    hour_start = floor_time("ingest_time", HOUR).alias("hour_start")
    rejected_user_id = F.when(~F.col("is_valid"), null_if_empty("user_id")).alias(
        "culprit"
    )
    error_codes = F.lit([rule.code for rule in DEFAULT_VALIDATION_CONFIG.rules()])
    rule_failed = F.array_contains(
        rules.split_reason("error_reason"), F.col("error_code")
    )
    return (
        validated_df.groupBy(hour_start, "error_reason", rejected_user_id)
        .count()
        .withColumn("error_code", F.explode(error_codes))
        .groupBy("hour_start", "error_code")
        .agg(
            F.sum("count").alias("messages"),
            sum_if(rule_failed, "count").alias("hits"),
            sum_if(F.col("error_reason") == F.col("error_code"), "count").alias(
                "sole_hits"
            ),
            (sum_if(rule_failed, "count") / F.sum("count")).alias("hit_rate"),
            F.count_distinct(F.when(rule_failed, F.col("culprit"))).alias("users_hit"),
        )
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each archived field by ingest date.

    Reports null, empty and distinct counts, the maximum length and the most frequent value.
    """
    records_df = deduplicate_archive(
        read_archive(spark, data_dir), ingest_date(), *FIELDS
    )
    string_fields_df = records_df.withColumn("amount", F.col("amount").cast("string"))
    value = F.col("value")
    return (
        string_fields_df.unpivot("ingest_date", list(FIELDS), "field_name", "value")
        .groupBy("ingest_date", "field_name", "value")
        .count()
        .groupBy("ingest_date", "field_name")
        .agg(
            F.sum("count").alias("records"),
            sum_if(value.isNull(), "count").alias("null_count"),
            sum_if(value == "", "count").alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).cast("long").alias("max_length"),
            most_frequent("value", "count").alias("top_value"),
            F.max(F.when(value.isNull(), 0).otherwise(F.col("count"))).alias(
                "top_count"
            ),
        )
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each observed top-level payload field and JSON type with the expected schema."""
    field_name = F.col("member_name")
    actual_type = F.col("json_type")
    numeric_fields = [
        name
        for name, dtype in PAYLOAD_FIELD_TYPES.items()
        if isinstance(dtype, NumericType)
    ]
    expected_type = F.when(field_name.isin(numeric_fields), "number").otherwise(
        "string"
    )
    status = (
        F.when(~field_name.isin(list(PAYLOAD_FIELD_TYPES)), "unknown_member")
        .when((actual_type == expected_type) | (actual_type == "null"), "declared")
        .otherwise("wrong_type")
    )
    field_types = F.inline(get_field_types(F.col("payload").cast("string")))
    return (
        read_log(spark, data_dir, "txn_messages")
        .select("ingest_time", field_types.alias("member_name", "json_type"))
        .groupBy(field_name, actual_type)
        .agg(F.count("*").alias("messages"), *first_and_last_seen())
        .withColumn("status", status)
    )


def bad_timestamp_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unparseable archived timestamps by pattern to show which formats need fixing."""
    raw_ts = F.col("raw_timestamp")
    unparseable_df = read_archive(spark, data_dir).filter(
        raw_ts.isNotNull() & parse_utc(raw_ts).isNull()
    )
    return (
        deduplicate_archive(unparseable_df, "ingest_time", "user_id", raw_ts)
        .groupBy(shape(raw_ts).alias("shape"))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(null_if_empty("user_id")).alias("user_count"),
            F.min(raw_ts).alias("example"),
            *first_and_last_seen(),
        )
    )


def unknown_source_suggestions(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest allowed source for each unknown source by Levenshtein distance.

    Also counts the records that would become valid if the source were remapped.
    """
    source_rule = rules.one_of("source", SOURCES)
    unknown_source_df = transactions.check(
        read_archive(spark, data_dir).filter(source_rule.condition)
    )
    candidates = (
        F.struct(
            F.levenshtein(fold_label("source"), F.lit(name))
            .cast("long")
            .alias("distance"),
            F.lit(name).alias("suggestion"),
        )
        for name in SOURCES
    )
    return (
        count_distinct_records(unknown_source_df, "source", "error_reason")
        .groupBy("source")
        .agg(
            F.sum("count").alias("records"),
            sum_if(F.col("error_reason") == source_rule.code, "count").alias(
                "rescuable"
            ),
            F.least(*candidates).alias("nearest"),
        )
        .select("source", "records", "rescuable", "nearest.*")
        .withColumn(
            "suggestion", F.when(F.col("distance") <= max_distance, F.col("suggestion"))
        )
    )


def top_rejected_users(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the users with the most rejections per ingest date and their most frequent error.

    Ranking uses only rejected records. Total record counts are then computed for the top users.
    """
    user_day_keys = ["ingest_date", "user_id"]
    records_df = read_archive(spark, data_dir).select("*", ingest_date())
    _, rejected_df = rules.split_by_validity(
        transactions.check(records_df.filter(transactions.has_user()))
    )
    user_rejections_df = (
        count_distinct_records(rejected_df, *user_day_keys, "error_reason")
        .groupBy(*user_day_keys)
        .agg(
            F.sum("count").alias("rejected"),
            most_frequent("error_reason", "count").alias("usual"),
        )
    )
    rank_order = [F.desc("rejected"), "user_id"]
    top_df = materialize(
        top_per_group(user_rejections_df, ["ingest_date"], rank_order, places)
    )
    return count_distinct_records(
        join_summary(records_df, top_df, user_day_keys, POSITION_COLUMNS),
        *top_df.columns,
    ).select(
        "ingest_date",
        "place",
        "user_id",
        "rejected",
        F.col("count").alias("records"),
        F.col("usual").alias("top_reason"),
    )


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of current vs. archived amounts per source.

    Amounts are binned by their number of digits, with add-one smoothing.
    """
    history_df = transactions.read_accepted_history(spark, data_dir)
    current_df = transactions.get_accepted_records(read_input(spark, data_dir))
    combined_df = history_df.withColumn("is_current", F.lit(False)).unionByName(
        current_df.withColumn("is_current", F.lit(True))
    )
    num_bins = len(str(transactions.MAX_AMOUNT))
    num_digits = F.length(F.col("amount").cast("string")).alias("digits")

    def build_distribution(is_current: bool) -> tuple[Column, list[Column]]:
        in_sample = F.col("is_current") == is_current
        sample_size = sum_if(in_sample, "count")
        bin_counts = (
            sum_if(in_sample & (F.col("digits") == i + 1), "count")
            for i in range(num_bins)
        )
        return sample_size, [
            (count + 1) / (sample_size + num_bins) for count in bin_counts
        ]

    (history_count, history_dist), (current_count, current_dist) = build_distribution(
        False
    ), build_distribution(True)
    return (
        combined_df.groupBy(transactions.source_label(), "is_current", num_digits)
        .count()
        .groupBy("source")
        .agg(
            history_count.alias("history_count"),
            current_count.alias("current_count"),
            sum(
                (q - p) * F.log(q / p) for p, q in zip(history_dist, current_dist)
            ).alias("psi"),
        )
    )
