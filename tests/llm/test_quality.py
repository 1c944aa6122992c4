"""Test quality signals against reference SQL and the label model against ground truth."""

import random
from collections import Counter

import pytest

from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.llm.corpora import query_duckdb, make_corpus, make_unique_text
from txgate.llm import queries
from txgate.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    QUALITY_RULES,
    QualityConfig,
    drop_low_quality,
    fit_label_model,
    score_quality,
)


def test_signal_counts_match_reference_sql(spark, corpus_dir):
    reference_sql = queries.load_reference_sql(queries.document_quality)
    expected = query_duckdb(reference_sql, documents=queries.read(spark, corpus_dir))
    scored_df = queries.document_quality(spark, corpus_dir)
    assert collect_sorted_rows(scored_df.drop("kept", "quality")) == expected
    assert scored_df.filter(
        "kept AND base_failed OR quality NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_words_in_repeated_ngrams_are_counted_once(spark):
    docs = make_corpus(
        spark, ["a a", "a a a", "a a a a", "a b c x a b c", "a b c d y a b c d a b"]
    )
    counts = collect_sorted_rows(score_quality(docs), "doc_id", "n_repeat_words")
    assert [count for _, count in counts] == [0, 0, 4, 6, 8]


def test_label_model_recovers_accuracies_without_labels():
    good_accuracies = (0.95, 0.9, 0.99, 0.7, 0.85)
    bad_accuracies = (0.9, 0.6, 0.4, 0.8, 0.75)
    rng = random.Random(1)

    def sample_votes() -> tuple[int, ...]:
        true_label, accuracies = (
            (GOOD, good_accuracies) if rng.random() < 0.7 else (BAD, bad_accuracies)
        )
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)

    model = fit_label_model(Counter(sample_votes() for _ in range(50_000)), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good + model.on_bad == pytest.approx(
        good_accuracies + bad_accuracies, abs=0.02
    )


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    labels_df = queries.read(spark, sample_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    scored_df = queries.document_quality(spark, sample_dir).filter("NOT base_failed")
    confusion_matrix = Counter(
        collect_sorted_rows(scored_df.join(labels_df, "doc_id"), "label", "kept")
    )
    assert confusion_matrix[1, True] > 30 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 5 * confusion_matrix[0, True]


def test_clean_corpus_is_fully_retained_despite_single_bad_vote(spark):
    long_word_text = " ".join(word * 4 for word in make_unique_text(999, 80).split())
    docs = make_corpus(
        spark,
        [
            long_word_text,
            *(make_unique_text(seed, 50 + 5 * seed) for seed in range(100)),
        ],
    )
    scored_df = score_quality(docs)
    assert scored_df.filter("doc_id = 0").first().votes.count(BAD) == 1
    assert scored_df.filter("NOT kept").isEmpty()


def test_drop_low_quality_handles_duplicate_rows_consistently(odd_docs):
    filtered_df = drop_low_quality(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert collect_sorted_values(filtered_df, "doc_id") == [
        20,
        21,
        21,
        21,
        21,
        23,
        None,
        None,
    ]


def test_config_rejects_too_many_rules():
    with pytest.raises(ValueError):
        QualityConfig(rules=QUALITY_RULES * 2)
