"""Detect near-duplicate documents using SimHash fingerprints and pigeonhole blocking.

Each fingerprint is split into blocks. Two fingerprints that differ in at most k bits differ in at
most k blocks, so every combination of all but k blocks is used as a join key, and near duplicates
share at least one key (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007).
Candidates that share a key are verified by Hamming distance. Identical fingerprints are
deduplicated first, so each group of copies is processed once, regardless of its size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txgate.llm.batches import map_columns_in_arrow
from txgate.llm.clusters import (
    LINK_SCHEMA,
    links_to_batches,
    cluster_near_duplicates,
    find_spanning_links,
)
from txgate.llm.documents import document_key, select_documents_by_key, sanitised_text
from txgate.operators.joins import salted_join
from txgate.session import releasing_shuffles
from txgate.sources.workspace import materialize, staging

BITS = 64
_SHINGLES_PER_CHUNK = 2**15


@dataclass(frozen=True)
class SimHash:
    """Fingerprint settings and the maximum Hamming distance between near duplicates.

    `blocks` and `cell_size` affect performance only. Six blocks and a distance of three give
    20 keys of about 32 bits, which keeps buckets small for up to billions of documents.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    blocks: int = 6
    cell_size: int = 2048

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < self.blocks <= BITS:
            raise ValueError(
                "need shingle_words >= 1 and 0 <= max_distance < blocks <= 64"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the signed SimHash: the bits set in over half of the shingles' XXH64 hashes."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        n_shingles = len(words) - width + 1 if words else 0
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, n_shingles, _SHINGLES_PER_CHUNK):
            shifted = (
                words[i : i + _SHINGLES_PER_CHUNK] for i in range(start, start + width)
            )
            shingles = map(b" ".join, zip(*shifted))
            hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(self.seed)))
            bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
        )

    def key_masks(self) -> list[int]:
        """Return a signed bitmask for each combination of blocks used as a join key."""
        block_masks = [
            sum(1 << bit for bit in range(block, BITS, self.blocks))
            for block in range(self.blocks)
        ]
        masks = [
            sum(subset)
            for subset in combinations(block_masks, self.blocks - self.max_distance)
        ]
        return np.array(masks, np.uint64).view(np.int64).tolist()


def mark_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `component_size` and `kept` per input row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is
    treated as a single shingle. Null, empty or blank texts get fingerprint zero, which is matched
    like any other. Long texts are not truncated. `component_id` is the smallest id (nulls last) in
    the connected component. Exactly one row per component is `kept`, even with duplicate rows or
    ids. Other columns are ignored, and an empty corpus returns no rows.
    """
    return _flag_near_duplicates(docs, simhash).select(
        "key.doc_id", "fingerprint", "component_id", "component_size", "kept"
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return the rows that `mark_near_duplicates` marks as kept, with all their columns."""
    return select_documents_by_key(
        docs, _flag_near_duplicates(docs, simhash).filter("kept")
    )


def _flag_near_duplicates(docs: DataFrame, simhash: SimHash) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [[simhash.fingerprint(text) for text in texts.to_pylist()]]

    texts = docs.select(
        document_key().alias("key"), sanitised_text().cast("binary").alias("text")
    )
    fingerprints = materialize(
        map_columns_in_arrow(texts, ["text"], fingerprint_batch, "node BIGINT").select(
            "node",
            F.struct("key", F.monotonically_increasing_id().alias("serial")).alias(
                "place"
            ),
        )
    )
    clusters = cluster_fingerprints(fingerprints, simhash)
    first_occurrence = F.coalesce("first", "place")
    return salted_join(
        fingerprints, clusters, ["node"], ["place"], "left", weight="copies"
    ).select(
        "place.key",
        F.col("node").alias("fingerprint"),
        first_occurrence["key"]["doc_id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        (first_occurrence == F.col("place")).alias("kept"),
    )


def cluster_fingerprints(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Run `cluster_near_duplicates` on rows of fingerprint (`node`) and occurrence (`place`)."""
    spark = fingerprints.sparkSession
    with releasing_shuffles(spark), staging(spark) as stage:
        distinct_fingerprints = stage(
            fingerprints.groupBy("node").agg(
                F.count("*").alias("copies"), F.min("place").alias("first")
            )
        )
        clusters = cluster_near_duplicates(
            distinct_fingerprints.withColumn(
                "buckets", _block_keys(F.col("node"), simhash)
            ),
            lambda cells: _link_similar_fingerprints(cells, simhash.max_distance),
            simhash.cell_size,
            stage,
        )
        return materialize(clusters)


def _block_keys(fingerprint: Column, simhash: SimHash) -> Column:
    masks = (F.lit(mask).cast("long") for mask in simhash.key_masks())
    return F.array(*(F.xxhash64(mask, fingerprint.bitwiseAND(mask)) for mask in masks))


def _link_similar_fingerprints(cells: DataFrame, max_distance: int) -> DataFrame:
    def find_cell_links(cell: np.ndarray) -> Iterator[tuple[int, int]]:
        bits = cell.view(np.uint64)
        return find_spanning_links(
            cell,
            lambda index, others: np.bitwise_count(bits[others] ^ bits[index])
            <= max_distance,
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cell_links = (
            find_cell_links(cell.values.to_numpy())
            for batch in batches
            for cell in batch["nodes"]
        )
        return links_to_batches(link for links in cell_links for link in links)

    return cells.mapInArrow(verify_candidates, LINK_SCHEMA)
