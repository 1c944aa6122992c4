"""Test text quality signals against a pure-Python reference implementation."""

import random
import re
from collections import Counter
from unicodedata import category

from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus
from txgate.llm.documents import WORD_PATTERN
from txgate.llm.quality_signals import measure


def is_odd(word: str) -> bool:
    has_unexpected_char = any(category(char)[0] not in "LMP" for char in word)
    return has_unexpected_char or bool(re.search(r"[#*%&@/_\\]|[!?]{2}", word))


def reference_signal_counts(text: str) -> dict[str, int]:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    categories = [category(char) for char in "".join(words)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": len(categories),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
        "n_odd_words": sum(map(is_odd, words)),
        "n_capitals": categories.count("Lu"),
        "n_digits": categories.count("Nd"),
        "n_non_letters": sum(
            char_category[0] not in "LM" for char_category in categories
        ),
        "n_punctuation_runs": len(re.findall(r"[!?#*$%&|<>]{2,}", text)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
    }


def assert_counts_match_reference(spark) -> None:
    rng = random.Random(5)
    alphabets = "ab  \n", "abzAZ19  \t\n\v\f\r\xa0\x85éÉß漢ǅ\u0301😀!?#$<_\\.,-"
    random_texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in range(200)
    ]
    texts = EDGE_CASE_TEXTS + random_texts
    rows = measure(make_corpus(spark, texts), F.col("text")).collect()
    assert [row.row for row in rows] == texts
    for row, text in zip(rows, texts):
        expected = reference_signal_counts(text or "")
        assert {name: row[name] for name in expected} == expected, text


def test_signal_counts_match_reference(spark):
    assert_counts_match_reference(spark)


def test_hash_collisions_do_not_affect_counts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(-1).cast("long"))
    assert_counts_match_reference(spark)
