"""Scan text for credentials without a shuffle.

A single Aho-Corasick pass finds the keywords of all detectors. Each detector's regex is then
evaluated only at its keyword hits, anchored at that position. A match is reported only if it
passes the detector's validator, which verifies the checksum for formats that embed one. Secrets
without a keyword are detected as sufficiently long runs of characters from a given alphabet.
"""

import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txgate.llm.batches import map_columns_in_arrow
from txgate.llm.documents import sanitised_text

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


class SecretMatch(NamedTuple):
    """A match with end-exclusive code point offsets. The secret value begins at `value_start`."""

    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of secret.

    `pattern` is anchored at one of the lowercase `keywords` (found case-insensitively) or at the
    start of a `run`, given as (alphabet, minimum length). The validator receives the pattern's
    last capture group, or the full match if it has none. Non-ASCII characters are replaced with
    question marks before matching.
    """

    kind: str
    pattern: str
    is_valid: Callable[[str], bool]
    keywords: tuple[str, ...] = ()
    run: tuple[str, int] | None = None


def min_length_validator(min_length: int) -> Callable[[str], bool]:
    return lambda secret: len(secret) >= min_length


def has_crc32_suffix(token: str) -> bool:
    """Check whether the last six characters are the base62 CRC-32 of the token's random part."""
    body, checksum = token.partition("_")[2][:-6], 0
    for digit in token[-6:]:
        checksum = checksum * 62 + _BASE62.index(digit)
    return zlib.crc32(body.encode()) == checksum


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return any(digits) and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


# Secrets detected by pattern and length alone.
GENERIC_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length_validator(8),
        keywords=("password", "passwd", "secret", "token", "apikey", "api_key"),
    ),
    Detector("access", r"AKIA[A-Z0-9]+", min_length_validator(16), keywords=("akia",)),
    Detector(
        "hex", r"[0-9a-f]+", min_length_validator(32), run=("0123456789abcdef", 32)
    ),
)

# Published formats with an embedded checksum.
CHECKSUM_DETECTORS = (
    Detector(
        "github",
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        has_crc32_suffix,
        keywords=("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    ),
    Detector("npm", r"\bnpm_[A-Za-z0-9]{36}\b", has_crc32_suffix, keywords=("npm_",)),
    Detector(
        "card",
        r"(?i)(?:card|visa|amex)[^\d\n]{0,20}(\d(?:[ -]?\d){12,18}?)(?![ -]?\d)",
        passes_luhn,
        keywords=("card", "visa", "amex"),
    ),
    Detector(
        "iban",
        r"(?i:iban)\W{1,5}([A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        passes_mod97,
        keywords=("iban",),
    ),
)

DETECTORS = GENERIC_DETECTORS + CHECKSUM_DETECTORS


class Scanner:
    """Scans text using the keyword automaton and compiled patterns of a set of detectors."""

    def __init__(self, detectors: Sequence[Detector]):
        self._detectors = detectors
        self._patterns = [
            re.compile(detector.pattern, re.ASCII) for detector in detectors
        ]
        self._automaton = ahocorasick.Automaton()
        self._shapes = {}
        for index, detector in enumerate(detectors):
            for keyword in detector.keywords:
                existing = self._automaton.get(keyword, [])
                self._automaton.add_word(keyword, [*existing, (index, len(keyword))])
            if detector.run:
                alphabet, min_length = detector.run
                alphabet_table = bytes(chr(value) in alphabet for value in range(256))
                self._shapes[index] = alphabet_table, b"\x00" + b"\x01" * min_length
        self._automaton.make_automaton()

    def scan(self, text: str) -> list[SecretMatch]:
        """Return the secrets in `text`, sorted by start offset and then by detector order."""
        ascii_bytes = text.encode("ascii", "replace")
        hits = self._hits(ascii_bytes)
        ascii_text = ascii_bytes.decode() if hits else ""
        secrets = (
            secret
            for index in sorted(hits)
            for secret in self._matches(index, ascii_text, sorted(hits[index]))
        )
        return sorted(secrets, key=lambda secret: secret.start)

    def _hits(self, ascii_bytes: bytes) -> dict[int, list[int]]:
        """Return candidate start offsets, keyed by detector index."""
        hits = defaultdict(list)
        if len(self._automaton):
            for end_index, entries in self._automaton.iter(
                ascii_bytes.lower().decode()
            ):
                for index, length in entries:
                    hits[index].append(end_index + 1 - length)
        for index, (alphabet_table, run_prefix) in self._shapes.items():
            mask = b"\x00" + ascii_bytes.translate(alphabet_table)
            start = -1
            while (start := mask.find(run_prefix, start + 1)) >= 0:
                hits[index].append(start)
        return hits

    def _matches(
        self, index: int, text: str, starts: list[int]
    ) -> Iterator[SecretMatch]:
        """Yield valid leftmost non-overlapping matches. Invalid ones still consume their text."""
        detector = self._detectors[index]
        pattern = self._patterns[index]
        prev_end = 0
        for start in starts:
            if start >= prev_end and (match := pattern.match(text, start)):
                prev_end = match.end()
                if detector.is_valid(match[pattern.groups]):
                    yield SecretMatch(
                        detector.kind, start, match.end(), match.start(pattern.groups)
                    )


def find_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return `doc_id` and `secrets`, an array of `SecretMatch` structs, per input row.

    Secrets of different kinds may overlap, and ties on start offset follow detector order. Long
    texts are not truncated, and null or empty texts have no secrets. Rows are scanned
    independently, so ids may be null or duplicated. Other columns are ignored, and an empty corpus
    returns no rows.
    """

    def scan_batch(texts: pa.Array) -> list[list[list[SecretMatch]]]:
        return [list(map(Scanner(detectors).scan, texts.to_pylist()))]

    return map_columns_in_arrow(
        docs.select("doc_id", sanitised_text().alias("text")),
        ["text"],
        scan_batch,
        "secrets ARRAY<STRUCT<kind STRING, start INT, end INT, value_start INT>>",
    )


def redact_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return `doc_id` and `text` per input row, with each secret value replaced by `[kind]`.

    Overlapping values are merged into one placeholder named after the first. Null text stays null.
    """

    def redact_text(text: str, scanner: Scanner) -> str:
        parts, cursor = [], 0
        for kind, _, end, start in sorted(
            scanner.scan(text), key=lambda secret: secret.value_start
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array) -> list[list[str]]:
        scanner = Scanner(detectors)
        return [[redact_text(text, scanner) for text in texts.to_pylist()]]

    texts = docs.select(
        "doc_id", sanitised_text().alias("text"), F.isnotnull("text").alias("has_text")
    )
    return map_columns_in_arrow(texts, ["text"], redact_batch, "text STRING").select(
        "doc_id", F.when(F.col("has_text"), F.col("text")).alias("text")
    )
