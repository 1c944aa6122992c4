"""Remove passages that appear in an earlier document, using paragraph-level MinHash LSH.

Paragraphs (lines) whose MinHash signatures match in a band are verified by the exact Jaccard
similarity of their shingles, and the resulting links are clustered into connected components. In
each component, the first document keeps its paragraphs and the rest are removed.

Paragraph similarity misses passages embedded in an otherwise different paragraph, so each text is
also split into overlapping, content-anchored windows that are matched exactly.

Candidate generation shuffles only hashes and positions. Text is moved twice: once to verify the
candidate paragraphs, and once to remove the duplicate spans.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txgate.llm import minhash
from txgate.llm.batches import (
    build_list_array,
    map_columns_in_arrow,
    lengths_to_offsets,
)
from txgate.llm.clusters import (
    LINK_SCHEMA,
    links_to_batches,
    cluster_near_duplicates,
    find_spanning_links,
)
from txgate.llm.documents import document_key, sanitised_text
from txgate.operators.joins import salted_join
from txgate.session import releasing_shuffles
from txgate.sources.workspace import Stage, materialize, staging

_UNITS_SCHEMA = (
    "paragraphs ARRAY<STRUCT<node BIGINT, start INT, end INT, line INT, buckets ARRAY<BIGINT>>>, "
    "windows ARRAY<STRUCT<window BIGINT, start INT, end INT>>"
)
_REMOVAL_SCHEMA = (
    "text STRING, removed ARRAY<STRUCT<start INT, end INT>>, n_removed_words BIGINT, "
    "n_repeated_words BIGINT"
)
# Translation table that maps whitespace bytes to 0 and word bytes to 1.
_WORD_BYTE_TABLE = bytes(not bytes([value]).isspace() for value in range(256))

Span = tuple[int, int]
# Joins a DataFrame to the texts on the document `key`.
_TextJoiner = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for passage deduplication.

    Paragraphs match when their similarity is at least `threshold`. The LSH bands are tuned to
    achieve `recall` for pairs exactly at that threshold. An exact repeat of `sure_words` words is
    always detected, regardless of position, and removed except for at most
    `sure_words - min_words` words at either end. Repeated spans shorter than `min_words` are never
    removed. `cell_size` affects performance only.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 32
    min_words: int = 40
    sure_words: int = 51
    cell_size: int = 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 1 <= self.min_words <= self.sure_words:
            raise ValueError("need shingle_words >= 1 and 1 <= min_words <= sure_words")
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")


def remove_repeated_passages(
    docs: DataFrame, rules: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return `doc_id`, the remaining `text`, the `removed` spans and word counts per input row.

    Spans are end-exclusive code point offsets into the original text and cover `n_removed_words`
    words. `n_repeated_words` also includes retained passages that later documents repeat.

    Words are split on ASCII whitespace and compared with A-Z lowercased; identical sequences are
    identified by a 64-bit hash. The document with the smallest id (nulls last) keeps all of its
    occurrences of a passage. Rows with the same id and text are treated as one document and get
    the same result; other ties are broken by a hash of the text. Long texts are not truncated, and
    null or empty texts are returned unchanged. Other columns are ignored, and an empty corpus
    returns no rows.
    """
    texts = docs.select(
        document_key().alias("key"),
        sanitised_text().alias("text"),
        F.isnull("text").alias("was_null"),
        # Salts duplicate rows in joins. Unlike a row number, it is stable across task retries.
        F.spark_partition_id().alias("origin"),
    )
    with releasing_shuffles(docs.sparkSession):
        texts_with_spans = _with_repeated_spans(texts, rules)

    def deduplicate_text(
        text: str, spans: list[list[int]] | None
    ) -> tuple[str, list[Span], int, int]:
        repeated = merge_spans((span[:2] for span in spans or []), rules.min_words)
        to_remove = merge_spans(
            (span[:2] for span in spans or [] if span[2]), rules.min_words
        )
        word_counts = (
            sum(end - start for start, end in group) for group in (to_remove, repeated)
        )
        return *remove_word_spans(text, to_remove), *word_counts

    def deduplicate_batch(texts: pa.Array, spans: pa.Array) -> Iterable:
        return zip(*map(deduplicate_text, texts.to_pylist(), spans.to_pylist()))

    return map_columns_in_arrow(
        texts_with_spans, ["text", "spans"], deduplicate_batch, _REMOVAL_SCHEMA
    ).select(
        "key.doc_id",
        F.when(~F.col("was_null"), F.col("text")).alias("text"),
        "removed",
        "n_removed_words",
        "n_repeated_words",
    )


def _with_repeated_spans(texts: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Add a `spans` column of word spans shared with another document, or null if there are none.

    Each span is [start, end, flag], where the flag is 1 if the other document comes first.
    """
    banding = minhash.tune_bands(rules.threshold, rules.recall, rules.max_hashes)
    with staging(texts.sparkSession) as stage:
        units = stage(
            map_columns_in_arrow(
                texts.select("key", "origin", "text"),
                ["text"],
                lambda batch: _extract_units(batch, rules, banding),
                _UNITS_SCHEMA,
            )
        )
        paragraphs = units.select("key", "origin", F.inline("paragraphs"))
        windows = units.select("key", "origin", F.inline("windows"))

        def join_texts(df: DataFrame, how: str = "inner") -> DataFrame:
            return salted_join(texts, df, ["key"], ["origin"], how, stored=units)

        with staging(texts.sparkSession) as temp_stage:
            clusters = _cluster_paragraphs(paragraphs, join_texts, rules, temp_stage)
            paragraph_spans = stage(
                _find_shared_spans(paragraphs, temp_stage(clusters), "node")
            )
        first_occurrence = F.min(F.struct("key", "start", "end")).alias("first")
        window_counts = windows.groupBy("window").agg(
            F.count("*").alias("copies"), first_occurrence
        )
        window_spans = _find_shared_spans(
            windows, stage(window_counts.filter(F.col("copies") > 1)), "window"
        )
        spans = materialize(
            paragraph_spans.union(window_spans)
            .groupBy("key")
            .agg(F.collect_set("span").alias("spans"))
        )
        return join_texts(spans, "left")


def _find_shared_spans(
    units: DataFrame, clusters: DataFrame, join_key: str
) -> DataFrame:
    """Return `key` and `span` for each cross-document duplicate and for its first occurrence."""
    occurrences = units.select(
        join_key, "origin", F.struct("key", "start", "end").alias("place")
    )
    clustered = salted_join(
        occurrences, clusters, [join_key], ["place", "origin"], weight="copies"
    )

    def build_span(column: str, is_duplicate: int) -> Column:
        bounds = F.array(f"{column}.start", f"{column}.end", F.lit(is_duplicate))
        return F.struct(F.col(f"{column}.key").alias("key"), bounds.alias("span"))

    duplicates = clustered.filter(F.col("place.key") != F.col("first.key"))
    return duplicates.select(
        F.inline(F.array(build_span("place", 1), build_span("first", 0)))
    )


def _extract_units(
    texts: pa.Array, rules: PassageDedupConfig, banding: tuple[int, int]
) -> list[pa.Array]:
    """Extract each text's paragraphs and windows, with word offsets relative to that text."""
    lines = pc.split_pattern(texts, "\n")
    words, line_starts = minhash.split_words(lines.flatten())
    word_hashes = minhash.hash_words(words)
    first_lines = lengths_to_offsets(lines.value_lengths().to_numpy())
    text_starts = line_starts[first_lines]

    def build_spans(
        hash_field: str, starts: np.ndarray, ends: np.ndarray, **extra_fields: pa.Array
    ) -> pa.Array:
        text_indices = np.searchsorted(text_starts, starts, "right") - 1
        fields = {
            hash_field: pa.array(minhash.hash_spans(word_hashes, starts, ends)),
            "start": pa.array(starts - text_starts[text_indices], pa.int32()),
            "end": pa.array(ends - text_starts[text_indices], pa.int32()),
        } | extra_fields
        structs = pa.StructArray.from_arrays(fields.values(), list(fields))
        return build_list_array(
            structs, np.bincount(text_indices, minlength=len(texts))
        )

    nonempty_lines = np.flatnonzero(np.diff(line_starts))
    starts = line_starts[nonempty_lines]
    ends = line_starts[nonempty_lines + 1]
    line_numbers = (
        nonempty_lines
        - np.repeat(first_lines[:-1], np.diff(first_lines))[nonempty_lines]
    )
    bands = minhash.compute_band_hashes(
        word_hashes, ends - starts, rules.shingle_words, *banding
    )
    buckets = build_list_array(bands.ravel(), np.full(len(bands), banding[0]))
    anchors = minhash.select_anchor_windows(
        word_hashes, text_starts, rules.min_words, rules.sure_words
    )
    return [
        build_spans(
            "node",
            starts,
            ends,
            line=pa.array(line_numbers, pa.int32()),
            buckets=buckets,
        ),
        build_spans("window", anchors, anchors + rules.min_words),
    ]


def _cluster_paragraphs(
    paragraphs: DataFrame,
    join_texts: _TextJoiner,
    rules: PassageDedupConfig,
    stage: Stage,
) -> DataFrame:
    """Map each paragraph with an exact or near duplicate to its cluster's `first` occurrence."""
    distinct_paragraphs = stage(
        paragraphs.groupBy("node").agg(
            F.count("*").alias("copies"),
            F.min(F.struct("key", "line", "start", "end")).alias("first"),
            F.first("buckets").alias("buckets"),
        )
    )

    def verify_candidates(cells: DataFrame) -> DataFrame:
        cells_with_ids = cells.select(F.xxhash64("nodes").alias("cell"), "nodes")
        members = stage(cells_with_ids.select("cell", F.explode("nodes").alias("node")))
        candidates = distinct_paragraphs.join(
            members.select("node").distinct(), "node", "left_semi"
        )
        contents = stage(_contents(candidates, join_texts))
        return _link_similar_paragraphs(
            salted_join(members, contents, ["node"], ["cell"]), rules
        )

    return cluster_near_duplicates(
        distinct_paragraphs, verify_candidates, rules.cell_size, stage
    ).drop("size")


def _contents(paragraphs: DataFrame, join_texts: _TextJoiner) -> DataFrame:
    """Look up each paragraph's `text` in the first document that contains it."""
    lines_by_doc = paragraphs.groupBy(F.col("first.key").alias("key")).agg(
        F.collect_list(F.struct("node", "first.line")).alias("wanted")
    )
    paragraph_texts = F.transform(
        "wanted",
        lambda ref: F.struct(
            ref["node"].alias("node"), F.get("lines", ref["line"]).alias("text")
        ),
    )
    return (
        join_texts(lines_by_doc)
        .select("wanted", F.split("text", "\n").alias("lines"))
        .select(F.inline(paragraph_texts))
        .distinct()
    )


def _link_similar_paragraphs(
    members: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Link paragraphs within each cell by Jaccard similarity, streaming one text at a time."""

    def find_cell_links(
        cell: Iterable[tuple[int, int, bytes]],
    ) -> Iterator[tuple[int, int]]:
        shingle_ids = defaultdict(count().__next__)
        nodes, shingle_sets = [], []
        for _, node, text in cell:
            words = text.lower().split()
            width = min(rules.shingle_words, len(words))
            shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
            nodes.append(node)
            shingle_sets.append(
                np.fromiter(set(map(shingle_ids.__getitem__, shingles)), np.int32)
            )
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])

        def is_similar(index: int, others: np.ndarray) -> np.ndarray:
            present = np.zeros(len(shingle_ids), bool)
            present[shingle_sets[index]] = True
            hits = present[
                np.concatenate([shingle_sets[other] for other in others.tolist()])
            ]
            intersection = np.add.reduceat(
                hits, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
            )
            return (
                intersection / (sizes[index] + sizes[others] - intersection)
                >= rules.threshold
            )

        return find_spanning_links(np.array(nodes), is_similar)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        cells = groupby(rows, itemgetter(0))
        return links_to_batches(
            link for _, cell in cells for link in find_cell_links(cell)
        )

    return (
        members.select("cell", "node", F.col("text").cast("binary"))
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(verify_candidates, LINK_SCHEMA)
    )


def merge_spans(spans: Iterable[Span], min_words: int) -> list[Span]:
    """Merge overlapping or adjacent word spans, then drop those shorter than `min_words`."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return [(start, end) for start, end in merged if end - start >= min_words]


def remove_word_spans(text: str, word_spans: list[Span]) -> tuple[str, list[Span]]:
    """Return the text without the given word spans, and the removed ranges in code points.

    Whitespace on one side of each span is also removed, preserving a line break if there is one.
    """
    if not word_spans:
        return text, []
    starts, ends = _find_word_bounds(text)
    removed = []
    for start, end in word_spans:
        gap_before = ends[start - 1] if start else 0
        gap_after = ends[end - 1]
        if end == len(starts):
            removed.append((gap_before, len(text)))
        elif start and "\n" in text[gap_after : starts[end]]:
            removed.append((gap_before, gap_after))
        else:
            removed.append((starts[start], starts[end]))
    bounds = [0, *chain.from_iterable(removed), len(text)]
    return (
        "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        removed,
    )


def _find_word_bounds(text: str) -> tuple[Sequence[int], Sequence[int]]:
    """Return the start and end offsets of each word, in code points."""
    in_word = np.frombuffer(
        f" {text} ".encode("ascii", "replace").translate(_WORD_BYTE_TABLE), bool
    )
    boundaries = memoryview(np.flatnonzero(in_word[1:] != in_word[:-1]))
    return boundaries[::2], boundaries[1::2]
