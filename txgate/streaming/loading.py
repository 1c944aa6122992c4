"""Consume the at-least-once valid topic into the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from txgate import transactions
from txgate.functions.times import DAY
from txgate.operators import rules
from txgate.plans.ledger import Ledger
from txgate.session import cached, run_concurrently
from txgate.sources.batch_folder import BatchFolder
from txgate.sources.tables import ARRIVAL_ORDER, MESSAGE_SCHEMA
from txgate.sources.topics import Output
from txgate.streaming.replay import Replay
from txgate.transactions import FIELDS, DEDUP_KEY

QUARANTINE_SCHEMA = f"{MESSAGE_SCHEMA}, error_reason STRING"


def ledger_writer(
    messages: DataFrame, ledger: Ledger, quarantine: Output
) -> DataStreamWriter:
    """Revalidate each message, ignoring its upstream result, then load or quarantine it."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            valid_df, invalid_df = rules.split_by_validity(batch_df)
            quarantine_df = invalid_df.select(*messages.columns, "error_reason")
            run_concurrently(
                batch_df.sparkSession,
                lambda: ledger.load(valid_df, batch_id),
                lambda: quarantine.publish(quarantine_df, batch_id),
            )

    validated_df = transactions.check(transactions.decode_fields(messages)).select(
        *ARRIVAL_ORDER,
        *FIELDS,
        "event_time",
        "is_valid",
        "error_reason",
        F.when(~F.col("is_valid"), F.col("payload")).alias("payload"),
    )
    return validated_df.writeStream.foreachBatch(load_batch)


def load_valid_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the stored valid topic, one day per batch, and return the resulting ledger."""
    replay = Replay.of_table(spark, data_dir, output, name="valid_messages", period=DAY)
    ledger = Ledger(spark, replay.folder / "ledger")
    quarantine = BatchFolder(spark, replay.folder / "quarantine", QUARANTINE_SCHEMA)
    output_paths = [ledger.path, quarantine.path]
    replay.run_query(
        lambda messages: ledger_writer(messages, ledger, quarantine), output_paths
    )
    return ledger.read().select(
        *DEDUP_KEY,
        "amount",
        "source",
        "event_time",
        "first_seen",
        "last_seen",
        "copies",
    )
