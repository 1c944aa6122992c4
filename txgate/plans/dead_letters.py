"""Triage, repair and audit of the stored output topics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate import transactions
from txgate.functions.text import fold_label, null_if_empty
from txgate.functions.times import normalise_utc
from txgate.operators import rules
from txgate.operators.dedup import first_per_key
from txgate.operators.joins import salted_join
from txgate.operators.ranking import top_per_group
from txgate.operators.rules import DEAD_LETTER, VALID
from txgate.session import run_concurrently
from txgate.sources.tables import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    ingest_date,
    first_and_last_seen,
)
from txgate.sources.workspace import materialize, new_folder, write_table
from txgate.transactions import FIELDS, DEDUP_KEY, SOURCES, read_input, read_output

UNREADABLE = "UNREADABLE"


def _stored_reason() -> Column:
    return F.coalesce(null_if_empty("stored_reason"), F.lit(UNREADABLE))


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead letters, distinct payloads and affected users per day and stored error code."""
    error_codes = F.array_distinct(rules.split_reason(_stored_reason()))
    return (
        read_output(spark, data_dir, DEAD_LETTER)
        .groupBy(ingest_date(), "payload", "user_id", "stored_reason")
        .agg(F.count("*").alias("messages"), *first_and_last_seen())
        .withColumn("error_code", F.explode(error_codes))
        .groupBy("ingest_date", "error_code")
        .agg(
            F.sum("messages").alias("messages"),
            F.count("payload").alias("distinct_payloads"),
            F.count_distinct(null_if_empty("user_id")).alias("user_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def repair_records(df: DataFrame) -> DataFrame:
    """Fix unambiguous errors by normalizing source case and padding, and timestamp format."""
    normalized_source = fold_label("source")
    raw_timestamp = F.col("raw_timestamp")
    return df.withColumns(
        {
            "source": F.when(
                normalized_source.isin(*SOURCES), normalized_source
            ).otherwise(F.col("source")),
            "raw_timestamp": F.coalesce(normalise_utc(raw_timestamp), raw_timestamp),
        }
    )


def repair_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair and revalidate dead letters; write the `replay`, `parked` and `outcomes` tables."""
    output = output or new_folder(spark, "repaired")
    validated_df = transactions.check(
        repair_records(read_output(spark, data_dir, DEAD_LETTER))
    )
    projected_df = validated_df.select(
        *POSITION_COLUMNS, *FIELDS, "error_reason", "is_valid"
    )
    outcomes_df = write_table(projected_df, output, "outcomes")
    valid_df, invalid_df = rules.split_by_validity(outcomes_df)
    run_concurrently(
        spark,
        lambda: write_table(transactions.encode(valid_df, extra=()), output, "replay"),
        lambda: write_table(transactions.encode(invalid_df), output, "parked"),
    )
    outcome = F.when(F.col("is_valid"), "released").otherwise("parked")
    return outcomes_df.withColumn("outcome", outcome).drop("is_valid")


def resolve_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each rejected dedup key to its first valid resend since rejection, if any."""
    dlq_df = transactions.with_event_time(read_output(spark, data_dir, DEAD_LETTER))
    rejected_keys_df = materialize(
        dlq_df.filter(transactions.has_user() & F.col("event_time").isNotNull())
        .groupBy(*DEDUP_KEY)
        .agg(
            F.count("*").alias("dead_letters"),
            F.min("ingest_time").alias("rejected_at"),
        )
        .withColumn("case_id", F.monotonically_increasing_id())
    )
    valid_df, _ = rules.split_by_validity(
        transactions.check(read_input(spark, data_dir))
    )
    arrivals_df = materialize(valid_df.select(*DEDUP_KEY, *ARRIVAL_ORDER, "amount"))
    resends_df = (
        salted_join(arrivals_df, rejected_keys_df, DEDUP_KEY, POSITION_COLUMNS)
        .filter(F.col("ingest_time") >= F.col("rejected_at"))
        .groupBy("case_id")
        .agg(F.min(F.struct(*ARRIVAL_ORDER, "amount")).alias("resend"))
    )
    return rejected_keys_df.join(resends_df, "case_id", "left").select(
        *DEDUP_KEY,
        "dead_letters",
        "rejected_at",
        F.when(F.col("resend").isNull(), "open").otherwise("resolved").alias("status"),
        F.col("resend.ingest_time").alias("resolved_at"),
        F.col("resend.amount").alias("resolved_amount"),
    )


def sample_dead_letters(
    spark: SparkSession, data_dir: str, per_reason: int = 20, seed: int = 0
) -> DataFrame:
    """Sample dead letters uniformly per error reason. Deterministic for a given input and seed."""
    dlq_df = read_output(spark, data_dir, DEAD_LETTER)
    reasons_df = materialize(
        dlq_df.select(*POSITION_COLUMNS, _stored_reason().alias("error_reason"))
    )
    hash_order = [F.xxhash64(F.lit(seed), *POSITION_COLUMNS), *POSITION_COLUMNS]
    group_sizes_df = reasons_df.groupBy("error_reason").agg(
        F.count("*").alias("group_size")
    )
    sample_df = top_per_group(reasons_df, ["error_reason"], hash_order, per_reason)
    return sample_df.join(group_sizes_df, "error_reason").select(
        *POSITION_COLUMNS, "error_reason", "group_size"
    )


def cross_topic_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dedup keys present in both output topics, with their first message in each."""

    def read_first_arrivals(topic: str) -> DataFrame:
        messages_df = read_output(spark, data_dir, topic).dropna(subset=list(DEDUP_KEY))
        projected_df = messages_df.select(
            *DEDUP_KEY, *ARRIVAL_ORDER, "amount", "stored_reason"
        )
        return first_per_key(
            projected_df, DEDUP_KEY, ARRIVAL_ORDER, copies=F.count("*")
        ).alias(topic)

    valid_time = F.col("valid.ingest_time")
    dlq_time = F.col("dlq.ingest_time")
    first_topic = F.when(valid_time < dlq_time, VALID).when(
        dlq_time < valid_time, DEAD_LETTER
    )
    return (
        read_first_arrivals(VALID)
        .join(read_first_arrivals(DEAD_LETTER), list(DEDUP_KEY))
        .select(
            *DEDUP_KEY,
            F.col("valid.copies").alias("valid_copies"),
            F.col("dlq.copies").alias("dlq_copies"),
            F.col("valid.amount").alias("valid_amount"),
            F.col("dlq.amount").alias("dlq_amount"),
            F.col("dlq.stored_reason").alias("error_reason"),
            first_topic.otherwise("tie").alias("first_output"),
        )
    )


def audit_output_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find output messages that are malformed, misrouted or have a wrong validation result."""
    valid_df, dlq_df = (
        read_output(spark, data_dir, topic).withColumn("topic", F.lit(topic))
        for topic in (VALID, DEAD_LETTER)
    )
    finding = (
        F.when(~F.col("is_object"), "unreadable")
        .when(F.col("topic") != rules.destination(), "wrong_topic")
        .when(~F.col("stored_flag").eqNullSafe(F.col("is_valid")), "wrong_flag")
        .when(~F.col("stored_reason").eqNullSafe(F.col("error_reason")), "wrong_reason")
    )
    return (
        transactions.check(valid_df.unionByName(dlq_df))
        .withColumn("finding", finding)
        .filter(F.col("finding").isNotNull())
        .withColumnRenamed("error_reason", "expected_reason")
        .select(
            "topic", *POSITION_COLUMNS, "finding", "stored_reason", "expected_reason"
        )
    )
