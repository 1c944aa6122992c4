"""Policies for handling late, duplicate and future-dated messages in a streaming job."""

from dataclasses import dataclass
from datetime import timedelta
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

from txgate import transactions
from txgate.functions.times import HOUR, to_micros
from txgate.operators.rules import Rule, passes_all
from txgate.transactions import (
    ALLOWED_DELAY,
    DEFAULT_VALIDATION_CONFIG,
    ValidationConfig,
)

# Message outcomes, as stored in the `fate` column.
FIRST = "first"  # first occurrence of its dedup key
DUPLICATE = (
    "repeat"  # later occurrence; gets its own row only if duplicates are rejected
)
LATE = "late"  # at or behind the watermark; routed to neither topic
EXEMPT = "exempt"  # routed without deduplication


class Policy(Protocol):
    """Configurable behavior of `PolicyProcessor`, as expressions over a decoded message."""

    reject_repeats: bool
    # Whether dead letters keep their raw payloads.
    keeps_payloads: bool
    # Whether each topic partition has its own clock, with the minimum driving the watermark.
    clock_per_partition: bool

    def clock(self) -> Column:
        """Return the timestamp whose maximum advances the watermark. May use the initial `fate`."""

    def watermark(self, clock_micros: int) -> int:
        """Return the event time before which keys expire. Both times are in microseconds."""

    def fate_on_arrival(self) -> Column:
        """Return LATE or EXEMPT, or null for a message that needs deduplication."""

    def rules(self) -> list[Rule]:
        """Return the stateless validation rules, in error code order."""


@dataclass(frozen=True)
class WatermarkPolicy:
    """Drop messages at or behind the watermark, then deduplicate and validate the rest.

    The watermark is the maximum event time of all earlier batches minus `delay`. With
    `reject_repeats`, duplicates become dead letters. With `max_lead`, messages dated more than
    that after their ingest time also become dead letters, and do not advance the watermark.
    """

    delay: timedelta = ALLOWED_DELAY
    checks: ValidationConfig = DEFAULT_VALIDATION_CONFIG
    reject_repeats: bool = False
    max_lead: timedelta | None = None

    keeps_payloads = False
    clock_per_partition = False

    def clock(self) -> Column:
        return F.when(F.col("fate").isNull(), F.col("event_time"))

    def watermark(self, clock_micros: int) -> int:
        return clock_micros - to_micros(self.delay)

    def fate_on_arrival(self) -> Column:
        is_late = F.col("event_time") <= F.col("watermark")
        return F.when(~passes_all(self._guards()), EXEMPT).when(is_late, LATE)

    def rules(self) -> list[Rule]:
        return [*self.checks.rules(), *self._guards()]

    def _guards(self) -> list[Rule]:
        return (
            [] if self.max_lead is None else [transactions.future_dated(self.max_lead)]
        )


@dataclass(frozen=True)
class LosslessPolicy:
    """Drop nothing: mistyped, late and duplicate messages become recoverable dead letters.

    A message is late if it was ingested more than `delay` after its event time. A key expires
    once a duplicate would be late in every partition, so the slowest partition determines the
    watermark. `grace` extends key retention to allow for partitions that have not produced data
    yet and for out-of-order ingest times within a partition.
    """

    delay: timedelta = ALLOWED_DELAY
    checks: ValidationConfig = DEFAULT_VALIDATION_CONFIG
    grace: timedelta = HOUR

    reject_repeats = True
    keeps_payloads = True
    clock_per_partition = True

    def clock(self) -> Column:
        return F.col("ingest_time")

    def watermark(self, clock_micros: int) -> int:
        return clock_micros - to_micros(self.delay + self.grace)

    def fate_on_arrival(self) -> Column:
        is_late = transactions.late_arrival(self.delay).fired
        return F.when(is_late | F.col("event_time").isNull(), EXEMPT)

    def rules(self) -> list[Rule]:
        extra_rules = [
            transactions.mistyped_amount(),
            transactions.late_arrival(self.delay),
        ]
        return [*self.checks.rules(), *extra_rules]
