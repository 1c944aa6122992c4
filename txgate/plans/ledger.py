"""The ledger: a table that holds each valid transaction exactly once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate import transactions
from txgate.functions.times import DAY, period_number
from txgate.operators.dedup import first_per_key
from txgate.operators.fingerprints import fingerprint
from txgate.session import run_concurrently
from txgate.sources.tables import FIELDS_SCHEMA, POSITION_COLUMNS, read_table
from txgate.sources.versioned_table import UpdateId, VersionedTable
from txgate.sources.workspace import new_folder
from txgate.transactions import FIELDS, DEDUP_KEY

_FIRST_ARRIVAL_ORDER = ("first_seen", *POSITION_COLUMNS)
_FIRST_ARRIVAL_COLUMNS = ("amount", "source", "event_time", *_FIRST_ARRIVAL_ORDER)
_OUTCOME_TYPE = "STRUCT<number: BIGINT, action: STRING, disputed: BOOLEAN>"
_SCHEMA = (
    f"{FIELDS_SCHEMA}, event_time TIMESTAMP, partition_id BIGINT, log_offset BIGINT, "
    f"first_seen TIMESTAMP, last_seen TIMESTAMP, copies BIGINT, last_merge {_OUTCOME_TYPE}"
)


class Ledger:
    """A transaction table partitioned by event date.

    The dedup key determines the date, so updates touch only the partitions of their keys.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._table = VersionedTable(
            spark, path, _SCHEMA, period_number("event_time", DAY)
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def load(self, valid_df: DataFrame, batch_id: int, writer: str = "load") -> None:
        """Load a batch from the valid topic, keeping the earliest record per key across batches."""
        self._table.merge(
            _deduplicate_entries(_to_ledger_entries(valid_df, outcome=F.lit(None))),
            lambda stored, incoming_df: _deduplicate_entries(
                stored.unionByName(incoming_df)
            ),
            UpdateId(writer, batch_id),
        )

    def merge(self, accepted_df: DataFrame, increment_name: str) -> int | None:
        """Upsert transactions with unique dedup keys. Stored entries take precedence over resends.

        Returns the merge number, or None if an increment with this name was already merged.
        """
        update_id = self._table.change_named(f"merge {increment_name}")
        inserted_outcome = F.struct(
            F.lit(update_id.number), F.lit("inserted"), F.lit(False)
        )
        was_applied = self._table.merge(
            _to_ledger_entries(accepted_df, inserted_outcome), _merge_entries, update_id
        )
        return update_id.number if was_applied else None

    def after_merge(self, merge_number: int | None) -> DataFrame:
        """Return all entries with their outcome in the latest merge, given by `merge_number`."""
        outcome = F.when(
            F.col("last_merge.number") == F.lit(merge_number), F.col("last_merge")
        )
        return self.read().select(
            *DEDUP_KEY,
            "amount",
            "source",
            "first_seen",
            "last_seen",
            F.coalesce(outcome["action"], F.lit("untouched")).alias("merge_action"),
            F.coalesce(outcome["disputed"], F.lit(False)).alias("disputed"),
        )


def _to_ledger_entries(valid_df: DataFrame, outcome: Column) -> DataFrame:
    return valid_df.select(
        *FIELDS,
        "event_time",
        *POSITION_COLUMNS,
        F.col("ingest_time").alias("first_seen"),
        F.col("ingest_time").alias("last_seen"),
        F.lit(1).cast("long").alias("copies"),
        outcome.cast(_OUTCOME_TYPE).alias("last_merge"),
    )


def _deduplicate_entries(entries_df: DataFrame) -> DataFrame:
    return first_per_key(
        entries_df,
        DEDUP_KEY,
        _FIRST_ARRIVAL_ORDER,
        last_seen=F.max("last_seen"),
        copies=F.sum("copies"),
        last_merge=F.max("last_merge"),
    )


def _merge_entries(stored: DataFrame, offered: DataFrame) -> DataFrame:
    has_stored = F.col("old.copies").isNotNull()
    has_incoming = F.col("new.copies").isNotNull()

    def prefer_stored(name: str) -> Column:
        return F.when(has_stored, F.col(f"old.{name}")).otherwise(F.col(f"new.{name}"))

    def columns_differ(*names: str) -> Column:
        old, new = (
            F.struct(*(f"{side}.{name}" for name in names)) for side in ("old", "new")
        )
        return old != new

    has_conflict = columns_differ("amount", "source")
    matched_outcome = F.col("new.last_merge").withField("action", F.lit("matched"))
    outcome = F.when(
        has_stored & has_incoming, matched_outcome.withField("disputed", has_conflict)
    )
    # Inputs may overlap, so avoid double-counting the message that created the entry.
    additional_copies = F.when(
        ~has_stored | columns_differ(*_FIRST_ARRIVAL_ORDER), F.col("new.copies")
    )
    return (
        stored.alias("old")
        .join(offered.alias("new"), list(DEDUP_KEY), "full")
        .select(
            *DEDUP_KEY,
            *(prefer_stored(name).alias(name) for name in _FIRST_ARRIVAL_COLUMNS),
            F.greatest("old.last_seen", "new.last_seen").alias("last_seen"),
            (F.zeroifnull("old.copies") + F.zeroifnull(additional_copies)).alias(
                "copies"
            ),
            outcome.otherwise(prefer_stored("last_merge")).alias("last_merge"),
        )
    )


def merge_new_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new input into the existing ledger, deduplicating against its full history.

    Inputs are identified by content fingerprint, so merging the same input again is a no-op.
    """
    delivered_fingerprint, input_fingerprint = run_concurrently(
        spark,
        lambda: fingerprint(read_table(spark, data_dir, "valid_messages")),
        lambda: fingerprint(read_table(spark, data_dir, "txn_messages")),
    )
    ledger = Ledger(spark, output or new_folder(spark, "ledger"))
    ledger.load(
        transactions.read_delivered(spark, data_dir),
        0,
        writer=f"load {delivered_fingerprint}",
    )
    accepted_df = transactions.get_accepted_records(
        transactions.read_input(spark, data_dir)
    )
    return ledger.after_merge(ledger.merge(accepted_df, input_fingerprint))
