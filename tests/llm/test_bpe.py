"""Test byte-pair encoding against the `tokenizers` library."""

import hashlib
import json
import os
import random
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus
from txgate.llm import bpe, queries

TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    "It's they'LL 'tis ''s !'d we've 12,345.6 ½ ²",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|≯",
    "a" * 20_001,
    "abab" * 3000 + "!" * 777,
    "  ́x Å ﬁ 한가 ​﻿᠎　 ",
]


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def make_random_texts() -> list[str]:
    rng = random.Random(4)
    alphabet = [*"abcdeest'  \n", *map(chr, rng.sample(range(0x500), 60)), *"漢😀"]
    return ["".join(rng.choices(alphabet, k=60)) for _ in range(500)]


def test_query_matches_reference_tokenizer(spark, corpus_dir, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())

    def summarize_encoding(text: str) -> tuple:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        parts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(hashlib.sha256(part.encode()).hexdigest() for part in parts)

    expected = Counter((doc_id, *summarize_encoding(text)) for doc_id, text in texts)
    assert (
        Counter(collect_sorted_rows(queries.token_round_trip(spark, corpus_dir)))
        == expected
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_on_edge_cases(spark, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = TOKENIZER_EDGE_CASES + make_random_texts()
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    vocabulary = bpe.Vocabulary.from_file(get_tokenizer_path(name))
    encoded = bpe.encode(make_corpus(spark, texts), vocabulary)
    assert collect_sorted_rows(encoded) == list(enumerate(ids))
    decoded = tokenizer.decode_batch(ids, skip_special_tokens=False)
    assert collect_sorted_rows(bpe.decode(encoded, vocabulary)) == list(
        enumerate(decoded)
    )


def test_byte_level_round_trip_is_lossless(spark):
    vocabulary = bpe.Vocabulary.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    round_trip = bpe.encode(
        make_corpus(spark, TOKENIZER_EDGE_CASES), vocabulary, and_decode=True
    )
    expected = [
        (doc_id, text or "") for doc_id, text in enumerate(TOKENIZER_EDGE_CASES)
    ]
    assert collect_sorted_rows(round_trip, "doc_id", "decoded") == expected


def test_decode_skips_invalid_token_ids(spark):
    rows = [(0, None), (1, [-1, None, 0, 10**6, 256])]
    encoded = spark.createDataFrame(rows, "doc_id INT, token_ids ARRAY<BIGINT>")
    decoded = bpe.decode(encoded, queries.load_production_vocabulary())
    assert collect_sorted_rows(decoded) == [(0, ""), (1, "! !</w>")]


def test_rejects_unsupported_settings(tmp_path):
    settings = json.loads(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
    tokenizer_path = tmp_path / "tokenizer.json"
    tokenizer_path.write_text(
        json.dumps(settings | {"normalizer": {"type": "StripAccents"}})
    )
    with pytest.raises(ValueError, match="normalizer"):
        bpe.Vocabulary.from_file(tokenizer_path)
