"""Test the secret scanner against a reference full-text regex scan.

All credentials here are synthetic or published example numbers.
"""

import hashlib
import random
import re
import string
import zlib
from collections import Counter

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpora import make_corpus
from txgate.llm import queries
from txgate.llm.secret_scan import DETECTORS, GENERIC_DETECTORS, Scanner, redact_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_DETECTORS = [
    ("assign", ASSIGNMENT_PATTERN, 8),
    ("access", "(AKIA[A-Z0-9]+)", 16),
    ("hex", "([0-9a-f]+)", 32),
]


def reference_scan(text: str) -> list[tuple[str, int, int]]:
    findings = [
        (kind, *match.span())
        for kind, pattern, min_length in REFERENCE_DETECTORS
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def make_token_with_checksum(prefix: str) -> str:
    body = "MadeUp" * 5
    base62_digits = string.digits + string.ascii_uppercase + string.ascii_lowercase
    checksum = (
        base62_digits[zlib.crc32(body.encode()) // 62**power % 62]
        for power in range(5, -1, -1)
    )
    return prefix + body + "".join(checksum)


def test_document_secrets_matches_reference_scan(spark, corpus_dir, texts):
    def summarize_findings(text: str) -> tuple:
        findings = reference_scan(text)
        spans = ",".join(":".join(map(str, finding)) for finding in findings)
        counts = (
            sum(finding[0] == kind for finding in findings)
            for kind, *_ in REFERENCE_DETECTORS
        )
        return *counts, hashlib.sha256(spans.encode()).hexdigest(), spans

    expected = Counter((doc_id, *summarize_findings(text)) for doc_id, text in texts)
    result_df = queries.document_secrets(spark, corpus_dir)
    assert Counter(collect_sorted_rows(result_df.drop("value_spans"))) == expected


def test_prefilter_does_not_change_scan_results():
    keywords = "password PassWd secret secretoken API_KEY apikey toKen ſecret AKIA akia"
    fragments = [
        *keywords.split(),
        *"==::  \"'\nİ😀x",
        "0123456789abcdef" * 2,
        "ABCDEF",
        "beef1234",
    ]
    rng = random.Random(7)
    scanner = Scanner(GENERIC_DETECTORS)
    kind_counts = Counter()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=14))
        assert [finding[:3] for finding in scanner.scan(text)] == reference_scan(
            text
        ), text
        kind_counts.update(kind for kind, *_ in reference_scan(text))
    assert len(kind_counts) == 3


@pytest.mark.parametrize(
    ("kind", "lead", "secret"),
    [
        ("github", "use ", make_token_with_checksum("ghp_")),
        ("npm", "é ", make_token_with_checksum("npm_")),
        ("card", "Visa no. ", "4111 1111 1111 1111"),
        ("iban", "IBAN: ", "GB82 WEST 1234 5698 7654 32"),
    ],
)
def test_detects_secret_only_with_valid_checksum(kind, lead, secret):
    scanner = Scanner(DETECTORS)
    (finding,) = scanner.scan(f"{lead}{secret}.")
    assert (finding.kind, finding.value_start, finding.end) == (
        kind,
        len(lead),
        len(lead + secret),
    )
    assert scanner.scan(f"{lead}{secret[:-1]}7.") == []


def test_overlapping_secrets_are_redacted_once(spark):
    docs = make_corpus(
        spark, [f'😀 token = "{"ab12" * 10}" and AKIA{"X" * 16}!', "nothing", None]
    )
    assert collect_sorted_rows(redact_secrets(docs)) == [
        (0, '😀 token = "[assign]" and [access]!'),
        (1, "nothing"),
        (2, None),
    ]
