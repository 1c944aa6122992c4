"""Format conversations and their loss masks for training, using vectorised byte operations.

Each turn has five segments: start marker, role, role-end marker, text and end marker. NumPy
computes segment lengths and offsets for a whole batch, then scatters the markers and content
into one preallocated Arrow buffer. This avoids creating a Python string per turn.

Each conversation produces one row unless it is very long. Long conversations are split into
several rows, built by different tasks, whose texts concatenate in `part`, `piece` order.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txgate.llm.batches import build_list_array, lengths_to_offsets, slice_batch
from txgate.llm.documents import sanitised_text

_FORMATTED_SCHEMA = "text STRING, loss_spans ARRAY<STRUCT<start BIGINT, end BIGINT>>"
_AUDIT_SCHEMA = (
    "n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, "
    "formatted_chars BIGINT"
)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers, additional reserved tokens, and the roles that contribute to the loss.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each control string, so content cannot be mistaken for a control string.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} must have two characters or more, no backslash, and no "
                    "character that begins a control string except its first"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, content: Column) -> Column:
        escaped = F.replace(content, F.lit("\\"), F.lit("\\\\"))
        for control in self.controls:
            escaped = F.replace(
                escaped, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}")
            )
        return escaped

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into unescaped (role, text) pairs."""
        *turns, remainder = formatted.split(self.turn_end)
        if remainder or not all(turn.startswith(self.turn_start) for turn in turns):
            raise ValueError("the text does not follow the template")
        pairs = (
            turn.removeprefix(self.turn_start).split(self.role_end) for turn in turns
        )
        return [(unescape(role), unescape(text)) for role, text in pairs]


def unescape(content: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", content)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    part_turns: int = 1024,
    piece_bytes: int = 2**22,
) -> DataFrame:
    """Apply a chat template to rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `part`, `piece`, `text` and `loss_spans`. Loss spans are half-open code
    point ranges in `text` that cover the escaped texts of the trained roles. A part covers
    `part_turns` turn numbers and is split into pieces of about `piece_bytes` bytes. A single
    turn is never split.

    A null role or text is treated as empty, null turns sort first, and rows with a null
    `conv_id` form one conversation. Ties on `turn` are broken by role, then text, and duplicate
    rows are preserved. Other columns are ignored, and empty input returns no rows.
    """
    rows = turns.select(
        "conv_id",
        # Null and negative turn numbers go in part 0, along with the first turns.
        F.greatest(F.floor(F.col("turn") / part_turns), F.lit(0)).alias("part"),
        "turn",
        sanitised_text("role").alias("role"),
        sanitised_text("text").alias("text"),
    )
    marker_bytes = len("".join(template.controls[:3]).encode())
    size = F.octet_length("role") + F.octet_length("text") + marker_bytes
    cumulative_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turn_struct = F.struct(
        "place",
        template.escape(F.col("role")).alias("role"),
        template.escape(F.col("text")).alias("text"),
        F.col("role").isin(*template.trained_roles).alias("trained"),
    )
    pieces = (
        rows.withColumn("place", F.sum(size).over(cumulative_window) - size)
        .groupBy(
            "conv_id", "part", F.floor(F.col("place") / piece_bytes).alias("piece")
        )
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
            F.sum(size).alias("size"),
        )
    )
    schema = StructType([*pieces.schema[:3], *StructType.fromDDL(_FORMATTED_SCHEMA)])

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, batch["size"]):
                columns = [
                    *chunk.columns[:3],
                    *assemble_conversations(chunk["turns"], template),
                ]
                yield pa.record_batch(columns, schema.names)

    return pieces.mapInArrow(format_batches, schema)


def assemble_conversations(
    conversations: pa.ListArray, template: ChatTemplate
) -> tuple[pa.Array, pa.Array]:
    """Return the formatted text and loss spans for each list of escaped turns."""
    turns = conversations.flatten()
    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    segments = [
        pa.repeat(template.turn_start, len(turns)),
        turns.field("role"),
        pa.repeat(template.role_end, len(turns)),
        turns.field("text"),
        pa.repeat(template.turn_end, len(turns)),
    ]
    stride = len(segments)

    lengths = np.column_stack([pc.binary_length(segment) for segment in segments])
    byte_offsets = lengths_to_offsets(lengths.ravel())
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for index, segment in enumerate(segments):
        data = _get_string_bytes(segment)
        segment_lengths = lengths[:, index]
        shifts = (
            byte_offsets[index:-1:stride] - lengths_to_offsets(segment_lengths)[:-1]
        )
        output[np.repeat(shifts, segment_lengths) + np.arange(len(data))] = data
    offsets_buffer = pa.py_buffer(byte_offsets[turn_offsets * stride])
    texts = pa.LargeStringArray.from_buffers(len(conversations), offsets_buffer, buffer)

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    trained_idx = np.flatnonzero(turns.field("trained").to_numpy(zero_copy_only=False))
    conv_idx = np.searchsorted(turn_offsets, trained_idx, "right") - 1
    conv_starts = char_offsets[turn_offsets[conv_idx] * stride]
    text_idx = trained_idx * stride + 3
    spans = pa.StructArray.from_arrays(
        [
            char_offsets[text_idx] - conv_starts,
            char_offsets[text_idx + 1] - conv_starts,
        ],
        ["start", "end"],
    )
    return texts.cast(pa.string()), build_list_array(
        spans, np.bincount(conv_idx, minlength=len(texts))
    )


def _get_string_bytes(strings: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the strings' concatenated bytes."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [strings.offset, strings.offset + len(strings)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums of `format_chats` output to detect lost or mislabelled text.

    Returns, per `conv_id`: `n_turns`; `turns_sha256` over each newline-terminated role and text;
    `loss_chars` and `loss_sha256` over the unescaped loss spans; and `formatted_chars`.
    Partial SHA-256 digests cannot be merged, so each conversation is streamed through one task.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_AUDIT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_chat(rows: Iterable[dict]) -> tuple[int, str, int, str, int]:
        turns_digest = hashlib.sha256()
        loss_digest = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for row in rows:
            formatted_chars += len(row["text"])
            for role, text in template.parse(row["text"]):
                n_turns += 1
                turns_digest.update(f"{role}\n{text}\n".encode())
            for span in row["loss_spans"]:
                text = unescape(row["text"][span["start"] : span["end"]])
                loss_chars += len(text)
                loss_digest.update(text.encode())
        return (
            n_turns,
            turns_digest.hexdigest(),
            loss_chars,
            loss_digest.hexdigest(),
            formatted_chars,
        )

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in slice_batch(batch, pc.utf8_length(batch["text"]))
        )
        chats = groupby(
            (row for chunk in chunks for row in chunk.to_pylist()),
            itemgetter("conv_id"),
        )
        audits = (
            dict(zip(schema.names, (conv_id, *audit_chat(rows))))
            for conv_id, rows in chats
        )
        while output_rows := list(islice(audits, 4096)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    sorted_chats = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    return sorted_chats.mapInArrow(audit_batches, schema)
