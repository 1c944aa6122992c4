"""Validate archived records against versioned rule sets."""

from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from txgate import transactions
from txgate.functions.numbers import sum_if
from txgate.operators import rules
from txgate.operators.passes import union_over_batches
from txgate.operators.running import running_max, with_running_aggregates
from txgate.sources.tables import ARRIVAL_ORDER, read_table
from txgate.transactions import (
    DEFAULT_VALIDATION_CONFIG,
    ValidationConfig,
    count_distinct_records,
    deduplicate_archive,
    read_archive,
)

# Maximum number of rule sets to inline as expressions in a single scan.
RULE_SETS_PER_PASS = 32

_SETTING_TYPES = {
    "min_amount": "BIGINT",
    "max_amount": "BIGINT",
    "sources": "ARRAY<STRING>",
    "source_required": "BOOLEAN",
}


def read_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each rule set's effective time, ID and `ValidationConfig` settings.

    The effective time is returned in `since` as epoch microseconds.
    """
    return (
        read_table(spark, data_dir, "rule_sets")
        .withColumn("sources", F.array_compact("allowed_sources"))
        .select(
            F.unix_micros("effective_from").alias("since"),
            "rule_set_id",
            *_SETTING_TYPES
        )
    )


def _to_validation_config(rule_set: Row) -> ValidationConfig:
    return ValidationConfig(**{name: rule_set[name] for name in _SETTING_TYPES})


def rule_set_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived validation results each rule set would change and the users affected."""
    validated_df = transactions.check(read_archive(spark, data_dir))
    rule_sets_df = read_rule_sets(spark, data_dir)
    impact_df = union_over_batches(
        rule_sets_df,
        RULE_SETS_PER_PASS,
        partial(_compute_rule_set_impact, validated_df),
    )
    return (
        rule_sets_df.select("rule_set_id")
        .join(impact_df, "rule_set_id", "left")
        .fillna(0)
    )


def _compute_rule_set_impact(checked: DataFrame, rule_sets: list[Row]) -> DataFrame:
    """Compute the impact of a batch of rule sets.

    Changed results are tracked in a bitmask, one bit per rule set, to avoid duplicating each
    record for every rule set.
    """
    baseline_valid = F.col("is_valid")
    change_bits = (
        F.when(
            rules.passes_all(_to_validation_config(rule_set).rules()) != baseline_valid,
            1 << index,
        ).otherwise(0)
        for index, rule_set in enumerate(rule_sets)
    )
    evaluated_df = checked.withColumn("flips", sum(change_bits, F.lit(0).cast("long")))
    affected_user = F.when(F.col("flips") != 0, F.col("user_id")).alias("user_id")

    rule_set_ids = F.lit([rule_set.rule_set_id for rule_set in rule_sets]).cast(
        "array<bigint>"
    )
    is_changed = F.bit_get("flips", "index") == 1
    return (
        count_distinct_records(evaluated_df, "is_valid", "flips", affected_user)
        # Each user has one row per bitmask. Repartition by user before exploding so that
        # distinct users are counted without shuffling a copy for every rule set.
        .repartition("user_id")
        .select("*", F.posexplode(rule_set_ids).alias("index", "rule_set_id"))
        .groupBy("rule_set_id")
        .agg(
            F.sum("count").alias("records"),
            sum_if(baseline_valid != is_changed, "count").alias("valid_rows"),
            sum_if(is_changed & ~baseline_valid, "count").alias("newly_valid"),
            sum_if(is_changed & baseline_valid, "count").alias("newly_rejected"),
            F.count_distinct("user_id", F.when(is_changed, True)).alias(
                "users_affected"
            ),
        )
    )


def validate_as_of_arrival(df: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Add the `rule_set_id` in effect at each record's `ingest_time` and validate against it.

    Records that predate every rule set get a null ID and the default validation config. A small
    number of rule sets is inlined to avoid a shuffle; otherwise they are merged with the records
    by time.
    """
    dated_df = rule_sets.dropna(subset="since")
    head_rows = dated_df.take(RULE_SETS_PER_PASS + 1)
    matched_df = (
        _assign_rule_sets_inline(df, head_rows)
        if len(head_rows) <= RULE_SETS_PER_PASS
        else _assign_rule_sets_by_merge(df, dated_df)
    )
    effective_rule_set = F.coalesce(
        "rule_set", _rule_set_literal(None, DEFAULT_VALIDATION_CONFIG)
    )
    resolved_df = matched_df.select(*df.columns, F.inline(F.array(effective_rule_set)))
    config = ValidationConfig(**{name: F.col(name) for name in _SETTING_TYPES})
    return transactions.check(resolved_df, config).drop(*_SETTING_TYPES)


def _rule_set_literal(rule_set_id: int | None, config: ValidationConfig) -> Column:
    values = vars(config) | {
        "sources": None if config.sources is None else list(config.sources)
    }
    setting_cols = (
        F.lit(values[name]).cast(dtype).alias(name)
        for name, dtype in _SETTING_TYPES.items()
    )
    return F.struct(F.lit(rule_set_id).cast("long").alias("rule_set_id"), *setting_cols)


def _assign_rule_sets_inline(df: DataFrame, rule_sets: list[Row]) -> DataFrame:
    ingest_micros = F.unix_micros("ingest_time")
    cases_latest_first = (
        F.when(
            ingest_micros >= rule_set.since,
            _rule_set_literal(rule_set.rule_set_id, _to_validation_config(rule_set)),
        )
        for rule_set in sorted(
            rule_sets, key=lambda row: (row.since, row.rule_set_id), reverse=True
        )
    )
    return df.withColumn("rule_set", F.coalesce(*cases_latest_first, F.lit(None)))


def _assign_rule_sets_by_merge(df: DataFrame, rule_sets_df: DataFrame) -> DataFrame:
    change = F.struct(
        "since", F.struct("rule_set_id", *_SETTING_TYPES).alias("to")
    ).alias("change")
    # Rule set changes have a null log position, so they sort before records with the same time.
    changes_df = rule_sets_df.select(
        F.timestamp_micros("since").alias("ingest_time"), change
    )
    merged_df = df.unionByName(changes_df, allowMissingColumns=True)
    return (
        with_running_aggregates(
            merged_df, {"latest": running_max("change")}, ARRIVAL_ORDER
        )
        .filter(F.col("change").isNull())
        .withColumn("rule_set", F.col("latest.to"))
    )


def validate_by_rules_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archived record against the rule set in effect at its ingest time."""
    validated_df = validate_as_of_arrival(
        read_archive(spark, data_dir), read_rule_sets(spark, data_dir)
    )
    return deduplicate_archive(validated_df, "rule_set_id", "is_valid", "error_reason")
