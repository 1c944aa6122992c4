"""Match each rejected message to the same user's next valid message.

A stream-stream join would pair each of a high-volume user's rejections with all their valid
messages in range. This uses an as-of lookup instead, whose cost is linear in the batch size.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate import transactions
from txgate.functions.times import elapsed_units, to_micros
from txgate.operators.running import running_min, with_running_aggregates
from txgate.session import cached
from txgate.sources.batch_folder import BatchFolder
from txgate.sources.tables import ARRIVAL_ORDER, LOG_SCHEMA, POSITION_COLUMNS
from txgate.sources.workspace import Stage, staging
from txgate.streaming.replay import Replay

RETRY_WINDOW = timedelta(minutes=3)

_ATTEMPT_COLUMNS = (*ARRIVAL_ORDER, "user_id", "amount", "is_valid", "error_reason")


def match_retries(
    attempts: DataFrame, retry_window: timedelta, stage: Stage
) -> DataFrame:
    """Return rejected attempts with the user's next valid attempt within `retry_window`, if any.

    The valid attempt must arrive strictly after the rejected one.
    """
    valid_attempt = F.when(F.col("is_valid"), F.struct(*ARRIVAL_ORDER, "amount"))
    # On equal ingest times, rejections sort first so they cannot match a simultaneous message.
    latest_first_order = [F.desc("ingest_time"), "is_valid", *POSITION_COLUMNS]
    within_window = elapsed_units("ingest_time", "_next.ingest_time") <= to_micros(
        retry_window
    )
    return (
        with_running_aggregates(
            attempts,
            {"_next": running_min(valid_attempt)},
            latest_first_order,
            by=["user_id"],
            stage=stage,
        )
        .filter(~F.col("is_valid"))
        .select(
            *attempts.columns,
            F.when(within_window, F.col("_next.ingest_time")).alias("retry_at"),
            F.when(within_window, F.col("_next.amount")).alias("retry_amount"),
        )
    )


class RetryMatcher:
    """A `foreachBatch` handler that matches retries in raw messages.

    Batches must be in arrival order. Pending rejections carry over to the next batch.
    """

    _SCHEMA = (
        f"{LOG_SCHEMA}, user_id STRING, amount BIGINT, is_valid BOOLEAN, error_reason STRING, "
        "retry_at TIMESTAMP, retry_amount BIGINT, waiting BOOLEAN"
    )

    def __init__(
        self, spark: SparkSession, path: str, retry_window: timedelta = RETRY_WINDOW
    ):
        self.path = path
        self._output = BatchFolder(spark, path, self._SCHEMA)
        self._patience = retry_window

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        if self._output.has(batch_id):
            return
        validated = transactions.check(transactions.decode_fields(messages))
        attempts = validated.filter(transactions.has_user()).select(*_ATTEMPT_COLUMNS)
        if batch_id:
            pending_rejections = self._output.read_batch(batch_id - 1).filter("waiting")
            attempts = attempts.unionByName(
                pending_rejections.select(*_ATTEMPT_COLUMNS)
            )
        with cached(attempts), staging(attempts.sparkSession) as stage:
            max_ingest_micros = attempts.agg(
                F.max(F.unix_micros("ingest_time"))
            ).first()[0]
            is_window_open = F.unix_micros("ingest_time") + to_micros(
                self._patience
            ) >= F.lit(max_ingest_micros)
            is_pending = F.col("retry_at").isNull() & is_window_open
            matched = match_retries(attempts, self._patience, stage)
            self._output.publish(matched.withColumn("waiting", is_pending), batch_id)

    def read(self) -> DataFrame:
        """Return one row per rejection so far. Pending rejections have null retry columns."""
        latest_batch_id = max(self._output.batch_ids(), default=0)
        return (
            self._output.read()
            .filter(~F.col("waiting") | (F.col("batch") == latest_batch_id))
            .withColumnRenamed("ingest_time", "rejected_at")
            .select(
                *POSITION_COLUMNS,
                "user_id",
                "error_reason",
                "rejected_at",
                "retry_at",
                "retry_amount",
            )
        )


def stream_reject_retry_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each rejected message with its user's successful retry within three minutes, if any."""
    replay = Replay.of_table(spark, data_dir, output, period=timedelta(hours=12))
    matcher = RetryMatcher(spark, replay.folder / "retries")
    replay.run_query(
        lambda messages: messages.writeStream.foreachBatch(matcher), [matcher.path]
    )
    return matcher.read()
