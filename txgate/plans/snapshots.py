"""Reports, reconciliation and upserts based on window snapshots from earlier monitor runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate import transactions
from txgate.functions.times import DAY, period_number
from txgate.operators import rules, windows
from txgate.operators.fingerprints import EMPTY_FINGERPRINT, fingerprint
from txgate.operators.running import running_max, with_running_aggregates
from txgate.operators.windows import METRIC_COLUMNS
from txgate.sources.tables import read_table
from txgate.sources.versioned_table import UpdateId, VersionedTable
from txgate.sources.workspace import new_folder
from txgate.transactions import DEDUP_KEY, read_delivered


def _read_distinct_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated snapshots. The explicit non-null key filter enables shuffle reuse."""
    snapshots_df = read_table(spark, data_dir, "window_snapshots")
    has_key = (
        F.isnotnull("run_id") & F.isnotnull("batch_id") & F.isnotnull("window_start")
    )
    return snapshots_df.filter(has_key).distinct()


def snapshot_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monitoring report for each stored snapshot, timestamped with `emitted_at`."""
    snapshots_df = _read_distinct_snapshots(spark, data_dir)
    return windows.report(snapshots_df, F.col("emitted_at"), by=["run_id", "batch_id"])


def snapshot_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows that were added or changed between consecutive snapshots of a run."""
    with_previous_df = with_running_aggregates(
        _read_distinct_snapshots(spark, data_dir),
        {"previous": running_max(F.struct("batch_id", *METRIC_COLUMNS))},
        ["batch_id"],
        by=["run_id", "window_start"],
        block=F.shiftright("batch_id", 16),
        include_self=False,
    )
    is_new = F.col("previous").isNull()
    count_delta, amount_delta = (
        F.col(name) - F.zeroifnull(f"previous.{name}") for name in METRIC_COLUMNS
    )
    return with_previous_df.filter(
        is_new | (count_delta != 0) | (amount_delta != 0)
    ).select(
        "run_id",
        "batch_id",
        "window_start",
        "emitted_at",
        F.when(is_new, "new").otherwise("revised").alias("change_type"),
        *METRIC_COLUMNS,
        count_delta.alias("count_delta"),
        amount_delta.alias("amount_delta"),
    )


def reported_totals(snapshots_df: DataFrame) -> DataFrame:
    """Sum the latest metrics reported by each run, per window."""
    return (
        snapshots_df.groupBy("run_id", "window_start")
        .agg(*(F.max_by(name, "batch_id").alias(name) for name in METRIC_COLUMNS))
        .groupBy("window_start")
        .agg(*windows.sum_metrics())
    )


def reconcile_report_with_valid_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the monitor's per-minute totals with the records delivered on the valid topic."""
    reported_df = reported_totals(read_table(spark, data_dir, "window_snapshots"))
    deduped_df = transactions.deduplicate_by_arrival(read_delivered(spark, data_dir))
    delivered_df = windows.window_totals(transactions.with_event_time(deduped_df)).drop(
        "window_end"
    )

    reported_cols = ["reported_count", "reported_amount"]
    delivered_cols = ["delivered_count", "delivered_amount"]
    status = (
        F.when(F.col("delivered_count").isNull(), "report_only")
        .when(F.col("reported_count").isNull(), "topic_only")
        .when(F.array(*reported_cols) == F.array(*delivered_cols), "match")
        .otherwise("mismatch")
    )
    return (
        reported_df.toDF("window_start", *reported_cols)
        .join(
            delivered_df.toDF("window_start", *delivered_cols), "window_start", "full"
        )
        .withColumn("status", status)
        .fillna(0)
    )


class MinuteTotals:
    """Persisted per-minute totals and the transactions added to them, both partitioned by day.

    Each increment is recorded before it is aggregated. If a run fails between the two steps, the
    next run aggregates the pending transactions.
    """

    _SCHEMA = (
        "window_start TIMESTAMP, transaction_count BIGINT, total_amount BIGINT, "
        "inserted_by BIGINT, updated_by BIGINT"
    )
    _COUNTED = (
        "user_id STRING, raw_timestamp STRING, event_time TIMESTAMP, amount BIGINT, "
        "added_by BIGINT"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, self._SCHEMA, period_number("window_start", DAY)
        )
        self._counted = VersionedTable(
            spark, f"{path}/counted", self._COUNTED, period_number("event_time", DAY)
        )

    def start_from(self, totals_df: DataFrame, update_name: str) -> None:
        """Seed a new table. Raises ValueError if it is in use and was not seeded with these totals.

        Different totals could overlap the stored ones, which cannot be detected without their
        underlying transactions.
        """
        update_id = self._table.change_named(f"start {update_name}")
        if update_id.number > 1:
            raise ValueError(f"{self._table.path} did not start from these totals")
        self._add(totals_df, 0, update_id)

    def add(self, accepted_df: DataFrame, update_name: str) -> int | None:
        """Add previously uncounted transactions to the per-minute totals, regardless of age.

        Returns the increment number, or None if the increment was already applied.
        """
        update_id = self._counted.change_named(update_name)
        incoming_df = accepted_df.withColumn(
            "added_by", F.lit(update_id.number).cast("long")
        )
        self._counted.merge(incoming_df, self._first_wins, update_id)
        last_applied = self._table.last_applied("add") or 0
        pending_df = self._counted.read().filter(
            F.col("added_by").between(last_applied + 1, update_id.number)
        )
        totals_df = windows.window_totals(pending_df)
        is_new = self._add(
            totals_df, update_id.number, UpdateId("add", update_id.number)
        )
        return update_id.number if is_new else None

    def _add(
        self, totals_df: DataFrame, increment_number: int, update_id: UpdateId
    ) -> bool:
        increment_col = F.lit(increment_number).cast("long")
        increment_df = totals_df.withColumns(
            {"inserted_by": increment_col, "updated_by": increment_col}
        )
        return self._table.merge(increment_df, self._combine, update_id)

    @staticmethod
    def _first_wins(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return existing_df.unionByName(
            incoming_df.join(existing_df, list(DEDUP_KEY), "left_anti")
        )

    def after_adding(self, increment_number: int | None) -> DataFrame:
        """Return all per-minute totals with the merge action of the given (latest) increment.

        The running total is computed on read because one late transaction would change all
        subsequent rows.
        """
        merge_action = (
            F.when(F.col("inserted_by") == F.lit(increment_number), "inserted")
            .when(F.col("updated_by") == F.lit(increment_number), "updated")
            .otherwise("untouched")
        )
        return windows.with_running_total(self._table.read()).select(
            "window_start",
            *METRIC_COLUMNS,
            "running_total",
            merge_action.alias("merge_action"),
        )

    @staticmethod
    def _combine(existing_df: DataFrame, increment_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(increment_df)
            .groupBy("window_start")
            .agg(
                *windows.sum_metrics(),
                F.min("inserted_by").alias("inserted_by"),
                F.max("updated_by").alias("updated_by"),
            )
        )


def upsert_window_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the stored per-minute totals with transactions that no earlier run has counted.

    Inputs are identified by content fingerprint, and each transaction is counted once even if
    inputs overlap. The increment is submitted twice to simulate a job retry.
    """
    table = MinuteTotals(spark, output or new_folder(spark, "minute-totals"))
    snapshots_df = read_table(spark, data_dir, "window_snapshots")
    if (snapshot_fingerprint := fingerprint(snapshots_df)) != EMPTY_FINGERPRINT:
        table.start_from(reported_totals(snapshots_df), snapshot_fingerprint)

    counted_keys_df = (
        transactions.read_output(spark, data_dir, rules.VALID)
        .select(*DEDUP_KEY)
        .distinct()
    )
    accepted_df = transactions.get_accepted_records(
        transactions.read_input(spark, data_dir)
    )
    increment_df = accepted_df.join(counted_keys_df, list(DEDUP_KEY), "left_anti")
    input_fingerprint = fingerprint(read_table(spark, data_dir, "txn_messages"))
    increment_number = table.add(increment_df, input_fingerprint)
    table.add(increment_df, input_fingerprint)
    return table.after_adding(increment_number)
