"""Monitor the raw stream for reject rate spikes and high-volume users."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate import transactions
from txgate.functions.times import DAY, interval, period_number
from txgate.operators import rules, windows
from txgate.operators.ranking import frequency_sort_key
from txgate.sources.versioned_table import UpdateId, VersionedTable
from txgate.streaming.monitors import SMALL_STATE_SETTINGS, replace_table
from txgate.streaming.replay import Replay
from txgate.transactions import DEFAULT_VALIDATION_CONFIG

HEAVY_USER_SCHEMA = "user_id STRING, approx_messages BIGINT, total_messages BIGINT"

_BATCH_PERIOD = timedelta(hours=12)


class RejectRates:
    """A `foreachBatch` sink that counts raw messages and rejections per ingest-time window.

    Windows never close, so the counts are stored in a table partitioned by day rather than in
    streaming state. Each batch rewrites only the partitions it affects.
    """

    def __init__(
        self, spark: SparkSession, path: str, size: timedelta = timedelta(minutes=10)
    ):
        self.path = path
        self._size = size
        self._checks = DEFAULT_VALIDATION_CONFIG.rules()
        self._counts = {
            "messages": F.count("*"),
            "rejected": F.count_if(~rules.passes_all(self._checks)),
            **{rule.code: F.count_if(rule.fired) for rule in self._checks},
        }
        counts_schema = ", ".join(f"{name} BIGINT" for name in self._counts)
        schema = f"window_start TIMESTAMP, window_end TIMESTAMP, {counts_schema}"
        self._table = VersionedTable(
            spark, path, schema, period_number("window_start", DAY)
        )

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        counts_df = (
            transactions.decode(messages)
            .groupBy(F.window("ingest_time", interval(self._size)))
            .agg(*(count.alias(name) for name, count in self._counts.items()))
            .select(*windows.window_bounds(), *self._counts)
        )
        self._table.merge(counts_df, self._add, UpdateId("stream", batch_id))

    def _add(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self._counts)
        return (
            existing_df.unionByName(new_df).groupBy(*windows.WINDOW_COLUMNS).agg(*sums)
        )

    def alerts(self, min_messages: int = 10, max_rate: float = 0.25) -> DataFrame:
        """Return windows whose reject rate exceeds `max_rate`, with their top error code."""
        sort_keys = (
            frequency_sort_key(F.lit(rule.code), F.col(rule.code))
            for rule in self._checks
        )
        return (
            self._table.read()
            .withColumn("reject_rate", F.col("rejected") / F.col("messages"))
            .withColumn("top_code", F.least(*sort_keys)["value"])
            .filter(
                (F.col("messages") >= min_messages) & (F.col("reject_rate") > max_rate)
            )
            .select(
                *windows.WINDOW_COLUMNS,
                "messages",
                "rejected",
                "reject_rate",
                "top_code",
            )
        )


def find_heavy_users(messages: DataFrame, k: int = 1000) -> DataFrame:
    """Find users who send more than about 1 / `k` of all messages, using a frequent-items sketch.

    Tracking 10 * `k` users bounds each estimate's error to 0.5 / `k` of the total. The result
    therefore includes every user with a share of at least 2 / `k`, and none below 1 / `k`.
    """
    num_cores = messages.sparkSession.sparkContext.defaultParallelism
    top_k = F.call_function("approx_top_k", F.col("user_id"), F.lit(k), F.lit(10 * k))
    return (
        transactions.decode_fields(messages)
        .filter(transactions.has_user())
        .coalesce(
            num_cores
        )  # Merge at most one sketch per core, regardless of input splits
        .agg(top_k.alias("top"), F.count("*").alias("total_messages"))
        .select(F.inline("top").alias("user_id", "approx_messages"), "total_messages")
        .filter(F.col("approx_messages") * k >= F.col("total_messages") * 1.5)
    )


def stream_reject_rate_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ten-minute windows with at least ten messages and a reject rate above 25%."""
    replay = Replay.of_table(spark, data_dir, output, period=_BATCH_PERIOD)
    rates = RejectRates(spark, replay.folder / "findings")
    replay.run_query(
        lambda messages: messages.writeStream.foreachBatch(rates), [rates.path]
    )
    return rates.alerts()


def approx_heavy_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the stream's heavy hitters, using state that does not grow with the number of users."""
    replay = Replay.of_table(spark, data_dir, output, period=_BATCH_PERIOD)
    table = VersionedTable(spark, replay.folder / "findings", HEAVY_USER_SCHEMA)
    replay.run_query(
        lambda messages: replace_table(find_heavy_users(messages), table),
        [table.path],
        SMALL_STATE_SETTINGS,
    )
    return table.read()
