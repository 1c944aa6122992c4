"""Builders for small test messages, tables and topics. All data is synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from txgate.sources.tables import MESSAGE_SCHEMA, SCHEMAS
from txgate.streaming.replay import Replay

START = datetime(2024, 2, 29)

_ARROW_TYPES = {
    "ARRAY<STRING>": pa.list_(pa.string()),
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def time_at(seconds: float) -> datetime:
    """Return the naive UTC datetime `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def iso_timestamp_at(seconds: int) -> str:
    return f"{time_at(seconds).isoformat()}Z"


def payload(user: object = "ann", time: int = 0, **members: object) -> bytes:
    """Build a JSON transaction with valid defaults. `members` adds or overrides fields."""
    defaults = {
        "user_id": user,
        "amount": 100,
        "timestamp": iso_timestamp_at(time),
        "source": "web",
    }
    return json.dumps(defaults | members).encode()


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(", "))
    ]
    arrow_schema = pa.schema(fields)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all job input tables as Parquet. Tables not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_message_rows(*batches: Sequence[bytes | None]) -> list[tuple]:
    """Build message rows across three partitions. Batch n arrives in minute n, in input order."""
    rows = []
    for minute, payloads in enumerate(batches):
        for index, content in enumerate(payloads):
            rows.append(
                (-index % 3, len(rows), time_at(60 * minute + index / 1000), content)
            )
    return rows


def make_replay(
    spark: SparkSession, replay_dir: Path, *batches: Sequence[bytes | None]
) -> Replay:
    messages = make_df(spark, make_message_rows(*batches), MESSAGE_SCHEMA)
    return Replay(messages, str(replay_dir), period=timedelta(minutes=1))
