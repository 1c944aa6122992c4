"""Test passage deduplication against brute-force paragraph comparison and injected duplicates."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    make_corpus,
    replace_words,
    make_unique_text,
    reference_connected_components,
)
from txgate.llm import minhash
from txgate.llm.passages import (
    PassageDedupConfig,
    remove_repeated_passages,
    remove_word_spans,
    merge_spans,
)


def jaccard(left: str, right: str) -> float:
    a, b = (
        set(zip(*(text.split()[offset:] for offset in range(5))))
        for text in (left, right)
    )
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("cell_size", [1024, 3])
def test_paragraph_clustering_matches_brute_force(spark, cell_size):
    rng = random.Random(2)
    paragraphs = [
        replace_words(
            make_unique_text(seed, 140), *rng.sample(range(140), rng.randint(0, 3))
        )
        for seed in range(8)
        for _ in range(12)
    ]
    rng.shuffle(paragraphs)
    pairs = combinations(enumerate(paragraphs), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if jaccard(a, b) >= 0.8]
    roots = reference_connected_components(range(len(paragraphs)), edges)
    prefixes = [make_unique_text(100 + doc_id, 30) for doc_id in roots]
    texts = [
        f"{prefix}\n{paragraph}" for prefix, paragraph in zip(prefixes, paragraphs)
    ]
    # The texts are too short to produce anchor windows, so only paragraph matching applies.
    config = PassageDedupConfig(sure_words=1000, cell_size=cell_size)
    actual = collect_sorted_rows(
        remove_repeated_passages(make_corpus(spark, texts), config), "doc_id", "text"
    )
    assert 8 < len(set(roots.values())) < 80
    assert actual == [
        (doc_id, texts[doc_id] if root == doc_id else prefixes[doc_id])
        for doc_id, root in roots.items()
    ]


def test_removes_long_duplicates_at_any_offset_and_keeps_short_ones(spark):
    def pad_passage(seed: int, passage: str) -> str:
        return f"{make_unique_text(seed, 20 + seed % 37)} {passage} {make_unique_text(seed + 5000, 60)}"

    lengths = [51] * 40 + [39] * 40
    passages = [
        make_unique_text(seed, num_words) for seed, num_words in enumerate(lengths)
    ]
    originals = [
        pad_passage(1000 + seed, passage) for seed, passage in enumerate(passages)
    ]
    duplicates = [
        pad_passage(2000 + seed, passage.replace(" ", "\n", 3))
        for seed, passage in enumerate(passages)
    ]
    result = remove_repeated_passages(make_corpus(spark, originals + duplicates))
    _, removed, repeated = zip(
        *collect_sorted_rows(result, "doc_id", "n_removed_words", "n_repeated_words")
    )
    assert repeated == removed[80:] * 2
    assert not any(removed[:80] + removed[120:])
    assert all(40 <= num_words <= 51 for num_words in removed[80:120])


def test_removes_short_lines_only_within_long_duplicate_passages(spark):
    short_lines = "\n".join(make_unique_text(seed, 6) for seed in range(8))
    notice = "All rights reserved."
    unique_text = make_unique_text(50, 60)
    texts = [
        f"{notice}\n{short_lines}",
        f"{make_unique_text(51, 9)}\n{short_lines}",
        f"{notice}\n{unique_text}\n{unique_text}",
    ]
    actual = collect_sorted_rows(
        remove_repeated_passages(make_corpus(spark, texts)), "doc_id", "text"
    )
    assert actual == [(0, texts[0]), (1, make_unique_text(51, 9)), (2, texts[2])]


def test_preserves_edge_case_rows_and_removes_passages_only_from_later_documents(
    odd_docs, odd_rows
):
    expected = [
        (doc_id, "" if text == make_unique_text(21, 80) and doc_id != 21 else text)
        for doc_id, text, *_ in odd_rows
    ]
    actual = collect_sorted_rows(remove_repeated_passages(odd_docs), "doc_id", "text")
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    ("spans", "rest", "cuts"),
    [
        ([(0, 2)], "c\nd e\nf g", [(0, 4)]),
        ([(1, 2), (2, 3)], "😀\nd e\nf g", [(1, 5)]),
        ([(3, 5)], "😀 b c\nf g", [(5, 9)]),
        ([(5, 7), (0, 1)], "😀 b c\nd e", [(9, 13)]),
        ([(0, 7), (2, 4)], "", [(0, 13)]),
    ],
)
def test_span_removal_uses_code_point_offsets_and_preserves_line_breaks(
    spans, rest, cuts
):
    assert remove_word_spans("😀 b c\nd e\nf g", merge_spans(spans, 2)) == (rest, cuts)


def test_hashing_and_span_removal_use_same_word_boundaries():
    rng = random.Random(5)
    alphabet = "aAbÉ😀? \t\n\v\f\r\0\x1c\x1f\x85\xa0\u2003"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(2000)]
    words, offsets = minhash.split_words(pa.array(["left out", *texts])[1:])
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        expected = text.encode().lower().split()
        assert [word.encode() for word in words[start:end].to_pylist()] == expected
        for index in range(len(expected)):
            remaining_text, _ = remove_word_spans(text, [(index, index + 1)])
            assert (
                remaining_text.encode().lower().split()
                == expected[:index] + expected[index + 1 :]
            )


@pytest.mark.parametrize("width", [1, 2, 7, 48, 300])
def test_sliding_argmin_returns_first_index_on_ties(width):
    values = np.random.default_rng(width).integers(0, 20, 300).astype(np.uint64)
    expected = [
        values[start : start + width].argmin()
        for start in range(len(values) - width + 1)
    ]
    assert minhash.sliding_argmin(values, width).tolist() == expected


def test_anchor_windows_are_independent_of_other_texts_in_batch():
    offsets = np.array([0, 0, 50, 101, 400, 400, 430, 900])
    word_hashes = (
        np.random.default_rng(3).integers(0, 2**63, offsets[-1]).astype(np.uint64)
    )
    windows_per_text = [
        start
        + minhash.select_anchor_windows(
            word_hashes[start:end], np.array([0, end - start]), 40, 51
        )
        for start, end in pairwise(offsets)
    ]
    assert [len(windows) for windows in windows_per_text[:3]] == [0, 0, 1]
    assert (
        minhash.select_anchor_windows(word_hashes, offsets, 40, 51).tolist()
        == np.concatenate(windows_per_text).tolist()
    )


def test_tuned_bands_meet_target_recall_at_threshold():
    bands, rows = minhash.tune_bands(0.8, 0.999, 32)
    word_hashes = (
        np.random.default_rng(1).integers(0, 2**63, (20_000, 54)).astype(np.uint64)
    )
    full_hashes, truncated_hashes = (
        minhash.compute_band_hashes(
            word_hashes[:, :size].ravel(),
            np.full(len(word_hashes), size),
            5,
            bands,
            rows,
        )
        for size in (54, 44)
    )
    assert (full_hashes == truncated_hashes).any(axis=1).mean() > 0.998
    with pytest.raises(ValueError):
        minhash.tune_bands(0.1, 0.999, 8)
