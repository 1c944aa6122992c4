"""Test SimHash against bit-by-bit reference fingerprints and brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.llm.corpora import make_corpus, reference_connected_components
from txgate.llm import queries
from txgate.llm.simhash import SimHash, drop_near_duplicates, cluster_fingerprints


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_clusters(
    fingerprints: list[int], max_distance: int = 3
) -> dict[int, int]:
    pairs = combinations(enumerate(fingerprints), 2)
    edges = ((i, j) for (i, a), (j, b) in pairs if (a ^ b).bit_count() <= max_distance)
    return reference_connected_components(range(len(fingerprints)), edges)


def test_simhash_components_match_brute_force(spark, corpus_dir, texts):
    texts.sort(key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_fingerprint(text) for _, text in texts]
    expected = Counter(
        (texts[index][0], f"{fingerprints[index]:016x}", texts[root][0])
        for index, root in reference_clusters(fingerprints).items()
    )
    components_df = queries.simhash_components(spark, corpus_dir)
    assert (
        Counter(
            collect_sorted_rows(components_df, "doc_id", "fingerprint", "component_id")
        )
        == expected
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    (expected,) = make_corpus(spark, ["été two"]).select(F.xxhash64("text")).first()
    assert SimHash().fingerprint("été\n TWO".encode()) == expected


def test_any_three_bit_flips_preserve_at_least_one_bucket_key():
    masks = SimHash().key_masks()
    for bits in combinations(range(64), 3):
        flip_mask = sum(1 << bit for bit in bits)
        assert any(mask & flip_mask == 0 for mask in masks)


def test_clustering_matches_reference_with_oversized_buckets(spark):
    rng = random.Random(5)
    fingerprints = [
        sum(1 << bit for bit in rng.sample(range(63), 3)) for _ in range(150)
    ]
    fingerprints_df = spark.createDataFrame(
        list(enumerate(fingerprints)), "place BIGINT, node BIGINT"
    )
    roots = reference_clusters(fingerprints)
    sizes = Counter(roots.values())
    expected = {
        (fingerprints[index], root, sizes[root])
        for index, root in roots.items()
        if sizes[root] > 1
    }
    clusters_df = cluster_fingerprints(fingerprints_df, SimHash(blocks=4, cell_size=8))
    assert len({root for _, root, _ in expected}) > 5
    assert collect_sorted_rows(clusters_df, "node", "first", "size") == sorted(expected)


def test_drop_near_duplicates_keeps_one_full_row_per_component(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert collect_sorted_values(deduped_df, "doc_id") == [
        0,
        *range(3, 10),
        20,
        21,
        21,
        None,
    ]


def test_config_rejects_too_few_blocks():
    with pytest.raises(ValueError):
        SimHash(max_distance=6, blocks=6)
