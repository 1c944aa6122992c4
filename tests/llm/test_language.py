"""Test language identification on held-out documents and mixtures with known proportions."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.corpora import make_corpus
from txgate.llm import queries
from txgate.llm.language import (
    MAX_LANGUAGES,
    estimate_shares,
    identify_languages,
    train_language_model,
)

# Synthetic languages. The first two share an alphabet, and the last has no spaces.
SYLLABLES = {
    "aa": "ka to mi ne ru",
    "bb": "ak ot im en ur",
    "cc": "по ле за ми",
    "dd": "山 川 日 本",
}


def make_language_text(language: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    words = ("".join(rng.choices(syllables, k=3)) for _ in range(num_words))
    return ("" if language == "dd" else " ").join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, make_language_text(lang, 200, seed))
        for lang in SYLLABLES
        for seed in range(1, 6)
    ]
    return train_language_model(spark.createDataFrame(rows, "lang STRING, text STRING"))


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).filter("held_out")
    pairs = collect_sorted_rows(
        predictions.join(queries.read(spark, sample_dir), "doc_id"), "lang", "lang_pred"
    )
    assert len(pairs) > 200
    assert np.mean([label == prediction for label, prediction in pairs]) > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(40)
    }
    rows = [
        (
            doc_id,
            make_language_text("cc" if is_held_out else "aa", 30, doc_id),
            "hidden" if is_held_out else "aa",
        )
        for doc_id, is_held_out in held_out.items()
    ]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = queries.document_languages(spark, str(tmp_path))
    expected = [(doc_id, is_held_out, "aa") for doc_id, is_held_out in held_out.items()]
    assert (
        collect_sorted_rows(predictions, "doc_id", "held_out", "lang_pred") == expected
    )


def test_recovers_languages_and_shares_from_mixed_text(spark, model):
    mixtures = [
        {"aa": 100},
        {"dd": 100},
        {"bb": 70, "aa": 30},
        {"aa": 20, "bb": 30, "cc": 50},
        {"aa": 9_000, "bb": 21_000},
    ]
    texts = [
        " ".join(make_language_text(*part) for part in mixture.items())
        for mixture in mixtures
    ]
    predictions = (
        identify_languages(make_corpus(spark, texts), model).orderBy("doc_id").collect()
    )
    for row, mixture in zip(predictions, mixtures, strict=True):
        shares = {
            lang: num_words / sum(mixture.values())
            for lang, num_words in mixture.items()
        }
        assert dict(row.languages) == pytest.approx(shares, abs=0.03)
        assert row.lang_pred == max(shares, key=shares.get)
        assert row.score == pytest.approx(max(shares.values()), abs=0.03)


def test_penalty_prevents_single_word_from_adding_language(spark, model):
    docs = make_corpus(
        spark, [f"{make_language_text('aa', 100)} {make_language_text('cc', 1)}"]
    )
    assert len(identify_languages(docs, model).first().languages) == 1
    assert len(identify_languages(docs, model, penalty=0).first().languages) == 2


def test_estimated_shares_maximize_likelihood():
    likelihoods = np.random.default_rng(1).random((2, 500)) ** np.array([[2], [3]])
    grid = np.linspace(0, 1, 1001)
    best_share = grid[
        np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(axis=1).argmax()
    ]
    assert estimate_shares(likelihoods, 1e-6)[0] == pytest.approx(best_share, abs=0.002)


def test_language_is_undetermined_iff_text_has_no_letters(spark, corpus_dir, texts):
    predictions = queries.document_languages(spark, corpus_dir)
    undetermined = predictions.filter("lang_pred = 'und' AND score = 0").collect()
    expected_ids = [doc_id for doc_id, text in texts if not any(map(str.isalpha, text))]
    assert sorted((row.doc_id for row in undetermined), key=repr) == sorted(
        expected_ids, key=repr
    )
    assert predictions.filter(
        "score BETWEEN 0 AND 1 AND held_out IS NOT NULL"
    ).count() == len(texts)


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = make_corpus(spark, ["some words"]).withColumn("lang", F.lit(None))
    assert collect_sorted_rows(
        identify_languages(docs, train_language_model(docs))
    ) == [(0, "und", 0.0, [])]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError):
        train_language_model(
            spark.range(MAX_LANGUAGES + 1).selectExpr("id AS lang", "'a' AS text")
        )
