"""Streaming deduplication and validation that records each message's outcome exactly once.

Spark's stateful deduplication keeps an arbitrary duplicate within a micro-batch, sends all rows
for a key to one task, and silently drops late and duplicate rows. Here it matters which row is
kept, and operators need to see what was dropped. Each micro-batch is therefore deduplicated by
arrival order and appended to a journal. All outputs read the journal, so they stay consistent.

The journal is also the deduplication state. Each key is written once, with its first message.
The dedup key determines the event time, so a batch reads only the earlier batches whose event-time
ranges overlap its own, and a batch can expire once the watermark has passed its latest key. Late
messages are counted on input and never shuffled.
"""

from contextlib import nullcontext
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txgate import transactions
from txgate.functions.times import timestamp_literal
from txgate.operators import rules
from txgate.operators.dedup import first_per_key, flag_repeats
from txgate.operators.records import with_parameters
from txgate.session import cached
from txgate.sources.batch_folder import BatchFolder, PartitionedBatchFolder
from txgate.sources.tables import (
    ARRIVAL_ORDER,
    FIELDS_SCHEMA,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
)
from txgate.streaming.policies import FIRST, LATE, DUPLICATE, Policy
from txgate.transactions import FIELDS, DEDUP_KEY

# Each row represents `copies` messages. `destination` is null if it is routed to neither topic.
JOURNAL_SCHEMA = (
    f"{MESSAGE_SCHEMA}, {FIELDS_SCHEMA}, event_time TIMESTAMP, fate STRING, copies BIGINT, "
    "is_valid BOOLEAN, error_reason STRING, destination STRING"
)

# Batches with at most this many dedup candidates broadcast their key hashes to look up stored keys.
MAX_BROADCAST_KEYS = 1_000_000
# Maximum number of partition clocks collected as observed metrics. Each adds a comparison per row.
MAX_WATCHED_PARTITIONS = 64

# The `fate` that marks stored keys during deduplication. These rows are never written back.
_REMEMBERED = "remembered"
_VALIDATED_COLUMNS = (*ARRIVAL_ORDER, *FIELDS, "event_time", "error_reason")
# `_alone` holds the position of a message classified on arrival, giving it its own dedup group.
_DEDUP_GROUP_COLUMNS = (*DEDUP_KEY, "_alone")


class BatchCounts(NamedTuple):
    """Message counts for a batch, by outcome. The last four fields sum to `messages`."""

    messages: int
    late_rows: int
    duplicate_rows: int
    dlq_rows: int
    valid_rows: int


class Batch(NamedTuple):
    """One micro-batch of the journal, with the watermark that applied to it."""

    id: int
    rows: DataFrame
    watermark: Column
    first_arrival: Column
    counts: BatchCounts


class PolicyProcessor:
    """Applies a policy to a message stream and maintains the journal.

    Late messages are written to the journal, with their payloads, only if `keep_late` is set.
    """

    def __init__(
        self, spark: SparkSession, path: str, policy: Policy, *, keep_late: bool = False
    ):
        # Partition by destination if dead letters keep payloads, so each topic scans only its rows.
        self.journal = (
            PartitionedBatchFolder(spark, path, JOURNAL_SCHEMA, by="destination")
            if policy.keeps_payloads
            else BatchFolder(spark, path, JOURNAL_SCHEMA)
        )
        self._policy = policy
        self._keep_late = keep_late
        # Batch ID -> [min, max] event time of its keys, for batches that still have unexpired keys.
        self._live: dict[int, list[int]] = {}
        for batch_id in self.journal.batch_ids():
            self._track(batch_id, self.journal.notes(batch_id))

        # Build the expressions once, since that takes longer than processing a small batch.
        fate, payload = F.col("fate"), F.col("payload")
        self._is_late = fate.eqNullSafe(LATE)
        is_routed = ~self._is_late
        is_valid = F.col("error_reason").isNull()
        self._fate_on_arrival = policy.fate_on_arrival()
        self._kept_on_arrival = [
            *map(F.col, _VALIDATED_COLUMNS),
            fate,
            F.when(self._is_late & keep_late | policy.keeps_payloads, payload).alias(
                "payload"
            ),
            F.when(fate.isNotNull(), F.struct(*POSITION_COLUMNS)).alias("_alone"),
        ]
        self._journal_row = [
            *map(F.col, (*_VALIDATED_COLUMNS, "fate", "copies")),
            is_valid.alias("is_valid"),
            F.when(is_routed, rules.destination(is_valid)).alias("destination"),
            F.when(~(is_routed & is_valid), payload).alias("payload"),
        ]
        self._clock = F.max(F.unix_micros(policy.clock()))
        self._partition_clocks: dict[str, Column] = {}
        self._on_arrival = [
            F.count("*").alias("messages"),
            F.count_if(self._is_late).alias("late"),
            F.min(F.unix_micros("ingest_time")).alias("first_arrival"),
            self._clock.alias("clock"),
        ]
        self._on_leaving = [
            rules.count_routed_to(rules.DEAD_LETTER).alias("rejected"),
            rules.count_routed_to(rules.VALID).alias("valid"),
            _event_time_range(fate == FIRST).alias("key_times"),
        ]
        # Spark prunes an empty shuffle from the plan, which also drops the late-message count. A
        # sentinel key that matches nothing keeps the shuffle non-empty.
        self._no_key = spark.range(0, 1, numPartitions=1).select(
            F.lit(_REMEMBERED).alias("fate"),
            F.struct(
                *(F.lit(None).cast("long").alias(name) for name in POSITION_COLUMNS)
            ).alias("_alone"),
        )

    def check(self, messages: DataFrame) -> DataFrame:
        """Decode and validate a stream of raw messages. This covers all stateless processing."""
        error_reason = rules.error_reason(self._policy.rules())
        validated_df = transactions.decode(messages).withColumn(
            "error_reason", error_reason
        )
        return validated_df.select(*_VALIDATED_COLUMNS, "payload")

    def admit(self, validated_df: DataFrame, batch_id: int) -> Batch:
        """Deduplicate and journal the next validated batch. A retry reuses the stored result."""
        clocks = self.journal.notes(batch_id - 1)["clocks"] if batch_id else {}
        watermark = timestamp_literal(self._watermark(clocks))
        if not self.journal.has(batch_id):
            incoming_df = (
                with_parameters(validated_df, watermark=watermark)
                .withColumn("fate", self._fate_on_arrival)
                .select(self._kept_on_arrival)
            )
            self._settle(incoming_df, batch_id, clocks, watermark)

        metadata = self.journal.notes(batch_id)
        self._track(batch_id, metadata)
        journal_df = self.journal.read_batch(batch_id)
        first_arrival = timestamp_literal(metadata["first_arrival"])
        return Batch(
            batch_id,
            journal_df,
            watermark,
            first_arrival,
            BatchCounts(*metadata["counts"]),
        )

    def expire(self, before: int) -> None:
        """Remove this run's earlier batches, except those still needed for deduplication."""
        self.journal.expire(before, keep=self._live)

    def _watermark(self, clocks: dict[str, int]) -> int | None:
        return self._policy.watermark(min(clocks.values())) if clocks else None

    def _track(self, batch_id: int, metadata: dict[str, Any]) -> None:
        watermark = self._watermark(metadata["clocks"])
        self._live = {
            tracked_id: [min_time, max_time]
            for tracked_id, (min_time, max_time) in (
                self._live | {batch_id: metadata["key_times"]}
            ).items()
            if max_time is not None and max_time >= watermark
        }

    def _settle(
        self,
        incoming_df: DataFrame,
        batch_id: int,
        clocks: dict[str, int],
        watermark: Column,
    ) -> None:
        # If only the previous batch has unexpired keys, loading them all is cheaper than scanning
        # the new batch to prune them. Each key is loaded this way only once.
        needs_prescan = bool(self._live.keys() - {batch_id - 1})
        clock_metrics = self._watched_clocks(clocks)
        needs_clock_scan = self._policy.clock_per_partition and not clock_metrics
        # Without a clock there is no watermark yet, so no message can be late.
        stores_late = self._keep_late and bool(clocks)
        needs_cache = needs_prescan or stores_late or needs_clock_scan
        with cached(incoming_df) if needs_cache else nullcontext():
            input_observation = Observation()
            output_observation = Observation()
            observed_df = incoming_df.observe(
                input_observation, *self._on_arrival, *clock_metrics
            )
            contenders = observed_df.filter(~self._is_late)
            stored_keys_df = (
                self._keys_of(incoming_df)
                if needs_prescan
                else self._keys_since(watermark)
            )
            for keys_df in (stored_keys_df, self._no_key):
                if keys_df is not None:
                    contenders = contenders.unionByName(
                        keys_df, allowMissingColumns=True
                    )
            deduplicate = (
                _reject_repeats if self._policy.reject_repeats else _count_repeats
            )
            journal_df = (
                deduplicate(contenders)
                .filter(F.col("fate") != _REMEMBERED)
                .select(self._journal_row)
            )
            output_dfs = [journal_df.observe(output_observation, *self._on_leaving)]
            if stores_late:
                # Write late rows first to populate the cache. In a union, both sides would start
                # concurrently on an empty cache, and each would read and decode the batch.
                late_df = incoming_df.filter(self._is_late).withColumn(
                    "copies", F.lit(1).cast("long")
                )
                output_dfs.insert(0, late_df.select(self._journal_row))

            def build_metadata() -> dict[str, Any]:
                metrics = input_observation.get | output_observation.get
                total_count, late_count, *routed_counts = map(
                    metrics.get, ("messages", "late", "rejected", "valid")
                )
                return {
                    "clocks": self._advanced(clocks, incoming_df, metrics),
                    "counts": [
                        total_count,
                        late_count,
                        total_count - late_count - sum(routed_counts),
                        *routed_counts,
                    ],
                    "first_arrival": metrics["first_arrival"],
                    "key_times": metrics["key_times"],
                }

            self.journal.publish(output_dfs, batch_id, build_metadata)

    def _watched_clocks(self, clocks: dict[str, int]) -> list[Column]:
        """Build a clock aggregate per known partition, plus a check that they cover all rows."""
        known_partitions = [name for name in clocks if name.isdigit()]
        if not (
            self._policy.clock_per_partition
            and 0 < len(known_partitions) <= MAX_WATCHED_PARTITIONS
        ):
            return []
        partition = F.col("partition_id")
        for name in set(known_partitions) - self._partition_clocks.keys():
            partition_time = F.when(
                partition == int(name), F.unix_micros(self._policy.clock())
            )
            self._partition_clocks[name] = F.max(partition_time).alias(f"clock_{name}")
        all_partitions_known = F.count_if(
            partition.isin(*map(int, known_partitions))
        ) == F.count("*")
        return [
            all_partitions_known.alias("all_watched"),
            *map(self._partition_clocks.get, known_partitions),
        ]

    def _advanced(
        self, clocks: dict[str, int], incoming_df: DataFrame, metrics: dict[str, Any]
    ) -> dict[str, int]:
        """Return the updated clocks after a batch: one per topic partition, or one global clock.

        The batch is rescanned only if it has a partition that the observed metrics do not cover.
        """
        if not self._policy.clock_per_partition:
            max_times = [("all", metrics["clock"])]
        elif metrics.get("all_watched"):
            max_times = [(name, metrics.get(f"clock_{name}")) for name in clocks]
        else:
            max_times = incoming_df.groupBy("partition_id").agg(self._clock).collect()
        batch_clocks = {str(name): time for name, time in max_times if time is not None}
        return clocks | {
            name: max(time, clocks.get(name, time))
            for name, time in batch_clocks.items()
        }

    def _keys_since(self, watermark: Column) -> DataFrame | None:
        return self._stored_keys(list(self._live), F.col("event_time") >= watermark)

    def _keys_of(self, incoming_df: DataFrame) -> DataFrame | None:
        """Return the stored dedup keys that may match the incoming messages."""
        is_candidate = F.col("fate").isNull() & F.col("event_time").isNotNull()
        summary_df = incoming_df.agg(
            F.count_if(is_candidate), _event_time_range(is_candidate)
        )
        candidate_count, (min_time, max_time) = summary_df.first()
        if not candidate_count:
            return None
        batch_ids = [
            batch_id
            for batch_id, (start, end) in self._live.items()
            if start <= max_time and min_time <= end
        ]
        in_range = F.col("event_time").between(
            timestamp_literal(min_time), timestamp_literal(max_time)
        )
        stored_keys_df = self._stored_keys(batch_ids, in_range)
        if stored_keys_df is None or candidate_count > MAX_BROADCAST_KEYS:
            return stored_keys_df
        key_hashes_df = F.broadcast(
            incoming_df.filter(is_candidate).select(
                F.xxhash64(*DEDUP_KEY).alias("wanted")
            )
        )
        return stored_keys_df.join(
            key_hashes_df, F.xxhash64(*DEDUP_KEY) == F.col("wanted"), "left_semi"
        )

    def _stored_keys(self, batch_ids: list[int], in_range: Column) -> DataFrame | None:
        """Read keys from earlier batches. They lack arrival columns, so they sort before messages."""
        if not batch_ids:
            return None
        first_occurrences_df = self.journal.read_batch(*batch_ids).filter(
            (F.col("fate") == FIRST) & in_range
        )
        return first_occurrences_df.select(*DEDUP_KEY, F.lit(_REMEMBERED).alias("fate"))


def _event_time_range(condition: Column) -> Column:
    event_micros = F.when(condition, F.unix_micros("event_time"))
    return F.array(F.min(event_micros), F.max(event_micros))


def _count_repeats(contenders: DataFrame) -> DataFrame:
    """Keep the first row per dedup key and record the number of occurrences in `copies`."""
    fate = F.coalesce(F.max("fate"), F.lit(FIRST))
    return first_per_key(
        contenders, _DEDUP_GROUP_COLUMNS, ARRIVAL_ORDER, copies=F.count("*"), fate=fate
    )


def _reject_repeats(contenders: DataFrame) -> DataFrame:
    """Keep every row and flag duplicates with an error code."""
    is_duplicate = F.col("is_repeat")
    outcome_columns = {
        "fate": F.coalesce("fate", F.when(is_duplicate, DUPLICATE).otherwise(FIRST)),
        "copies": F.lit(1).cast("long"),
        "error_reason": rules.append_error_reason(
            rules.Rule(rules.DUPLICATE_EVENT, is_duplicate)
        ),
    }
    return flag_repeats(contenders, _DEDUP_GROUP_COLUMNS, ARRIVAL_ORDER).withColumns(
        outcome_columns
    )
