"""Shuffle-free byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

A word's symbols are stored in a doubly linked list. A priority queue orders candidate merges by
rank and position, and entries invalidated by an earlier merge are skipped when popped, so even
very long words take O(n log n) time. Each task caches the words it has encoded.
"""

import json
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txgate.llm.batches import build_list_array, map_columns_in_arrow
from txgate.llm.documents import sanitised_text

# Default split pattern for byte-level tokenizers, used unless the tokenizer file defines one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)

# Cap the number of token ids because the vocabulary is broadcast.
MAX_TOKENS = 2**20
_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 64
_REMOVED_SYMBOL = -1


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Vocabulary, merge rules and settings of a byte-level BPE tokenizer."""

    # Decoded bytes indexed by token id, and the separator inserted between tokens.
    strings: list[bytes]
    separator: bytes
    special_ids: dict[str, int]
    # Token ids indexed by byte value, for non-final and word-final positions respectively.
    byte_ids: list[int]
    last_byte_ids: list[int]
    # ranks[left_id][right_id] is the merge rank; merged_ids[rank] is the resulting token id.
    ranks: list[dict[int, int]]
    merged_ids: list[int]
    normalizers: list[str]
    pattern: str
    drops_spaces: bool

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a `tokenizers` JSON file, ignoring its truncation and padding settings.

        Raises ValueError for unsupported settings.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        _require_supported(
            model["type"] == "BPE" and not any(map(model.get, _UNSUPPORTED_OPTIONS)),
            "model",
        )
        options = ("single_word", "lstrip", "rstrip", "normalized")
        _require_supported(
            not any(token[option] for token in added_tokens for option in options),
            "added token",
        )
        special_ids = {token["content"]: token["id"] for token in added_tokens}
        token_to_id = model["vocab"]
        id_to_token = {
            token_id: token for token, token_id in (token_to_id | special_ids).items()
        }
        _require_supported(max(id_to_token) < MAX_TOKENS, "size of vocabulary")

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        ranks: list[dict[int, int]] = [{} for _ in range(max(id_to_token) + 1)]
        for rank, (left, right) in enumerate(merges):
            ranks[token_to_id[left]][token_to_id[right]] = rank

        pattern = _get_split_pattern(config["pre_tokenizer"])
        drops_spaces = not regex.search(
            r"\s", "".join(regex.findall(pattern, " a  1 !\n "))
        )
        alphabet = _build_byte_alphabet()
        suffix = model["end_of_word_suffix"] or ""
        decode_token, separator = _parse_decoder(config["decoder"], alphabet)
        return cls(
            strings=[
                decode_token(id_to_token.get(token_id, ""))
                for token_id in range(len(ranks))
            ],
            separator=separator,
            special_ids=special_ids,
            byte_ids=[token_to_id[symbol] for symbol in alphabet],
            last_byte_ids=[token_to_id[symbol + suffix] for symbol in alphabet],
            ranks=ranks,
            merged_ids=[token_to_id[left + right] for left, right in merges],
            normalizers=_parse_normalizers(config["normalizer"], drops_spaces),
            pattern=pattern,
            drops_spaces=drops_spaces,
        )


def _require_supported(condition: bool, feature: str) -> None:
    if not condition:
        raise ValueError(f"the tokenizer has an unsupported {feature}")


def _unpack_steps(step: dict | None, key: str) -> list[dict]:
    return [] if step is None else step[key] if step["type"] == "Sequence" else [step]


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to one from U+0100 upwards."""
    fallback_chars = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in chars
    ]


def _get_split_pattern(pre_tokenizer: dict | None) -> str:
    match _unpack_steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError("the tokenizer has an unsupported pre-tokenizer")


def _parse_normalizers(normalizer: dict | None, drops_spaces: bool) -> list[str]:
    steps = _unpack_steps(normalizer, "normalizers")
    step_types = [
        step["type"]
        for step in steps
        if not (drops_spaces and step == _COLLAPSE_WHITESPACE_NORMALIZER)
    ]
    _require_supported(
        set(step_types) <= {"NFC", "NFD", "NFKC", "NFKD", "Lowercase"}, "normalizer"
    )
    return step_types


def _parse_decoder(
    decoder: dict | None, alphabet: list[str]
) -> tuple[Callable[[str], bytes], bytes]:
    """Return a token-to-bytes function and a separator. With no decoder, tokens are kept as is."""
    if decoder is None:
        return str.encode, b" "
    _require_supported(decoder["type"] == "ByteLevel", "decoder")
    byte_map = {symbol: byte for byte, symbol in enumerate(alphabet)}

    def decode_token(token: str) -> bytes:
        return (
            bytes(map(byte_map.get, token))
            if byte_map.keys() >= set(token)
            else token.encode()
        )

    return decode_token, b""


def merge_symbols(
    symbols: list[int], ranks: list[dict[int, int]], merged_ids: list[int]
) -> list[int]:
    """Apply BPE merges to a word, lowest rank first, breaking ties by leftmost position."""
    size = len(symbols)
    heap = [
        rank * size + pos
        for pos in range(size - 1)
        if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
    ]
    heapify(heap)
    symbols = [*symbols, _REMOVED_SYMBOL]
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    while heap:
        rank, pos = divmod(heappop(heap), size)
        left_id, right_pos = symbols[pos], next_pos[pos]
        if left_id == _REMOVED_SYMBOL or ranks[left_id].get(symbols[right_pos]) != rank:
            continue
        symbols[pos] = symbol = merged_ids[rank]
        symbols[right_pos] = _REMOVED_SYMBOL
        next_pos[pos] = successor = next_pos[right_pos]
        prev_pos[successor] = pos
        if (rank := ranks[symbol].get(symbols[successor])) is not None:
            heappush(heap, rank * size + pos)
        if pos and (rank := ranks[symbols[prev_pos[pos]]].get(symbol)) is not None:
            heappush(heap, rank * size + prev_pos[pos])
    return [symbol for symbol in symbols if symbol != _REMOVED_SYMBOL]


class _Codec(dict):
    """BPE encoder and decoder that caches each word's token ids as packed integers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._vocabulary = vocabulary
        self._split = regex.compile(vocabulary.pattern).findall
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens))})"
        )
        self._strings = pa.array(vocabulary.strings, pa.binary())

    def __missing__(self, word: str) -> bytes:
        vocabulary = self._vocabulary
        pieces = self._split(word) if vocabulary.drops_spaces else [word]
        if pieces == [word]:
            data = word.encode()
            symbols = [vocabulary.byte_ids[byte] for byte in data]
            symbols[-1] = vocabulary.last_byte_ids[data[-1]]
            merged = merge_symbols(symbols, vocabulary.ranks, vocabulary.merged_ids)
            ids = array("i", merged).tobytes()
        else:
            ids = b"".join(map(self.__getitem__, pieces))
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        packed_rows = [b"".join(self._encode(text)) for text in texts.to_pylist()]
        ids = np.frombuffer(b"".join(packed_rows), np.int32)
        return build_list_array(ids, [len(row) // ids.itemsize for row in packed_rows])

    def decode(self, ids: pa.ListArray) -> list[str]:
        token_bytes = build_list_array(
            self._strings.take(ids.flatten()), ids.value_lengths().to_numpy()
        )
        joined = pc.binary_join(token_bytes, pa.scalar(self._vocabulary.separator))
        return [data.decode(errors="replace") for data in joined.to_pylist()]

    def _encode(self, text: str) -> Iterator[bytes]:
        special_ids = self._vocabulary.special_ids
        has_special = any(token in text for token in special_ids)
        for index, part in enumerate(
            self._specials.split(text) if has_special else [text]
        ):
            if index % 2:
                yield array("i", [special_ids[part]]).tobytes()
            else:
                yield b"".join(map(self.__getitem__, self._words(part)))

    def _words(self, text: str) -> list[str]:
        for normalizer in self._vocabulary.normalizers:
            if normalizer == "Lowercase":
                # Match per-character lowercasing, which skips the Greek final-sigma rule.
                text = text.replace("Σ", "σ").lower()
            else:
                text = unicodedata.normalize(normalizer, text)
        if self._vocabulary.drops_spaces:
            # Much faster than the regex, which then only runs on cache misses.
            return text.replace("\n", " ").split(" ")
        return self._split(text)


def _make_codec_factory(df: DataFrame, vocabulary: Vocabulary) -> Callable[[], _Codec]:
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vars(vocabulary))
    codec_cache: list[_Codec] = []

    def get_codec() -> _Codec:
        if not codec_cache:
            codec_cache.append(_Codec(Vocabulary(**broadcast_vocab.value)))
        return codec_cache[0]

    return get_codec


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, and_decode: bool = False
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `token_ids` and, if `and_decode` is set, `decoded`.

    No special tokens are added, but any found in the text map to their ids. Null or empty text
    yields no tokens, and long texts are never truncated. Rows are encoded independently, so
    `doc_id` may be null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    get_codec = _make_codec_factory(docs, vocabulary)

    def encode_batch(texts: pa.Array) -> list:
        ids = get_codec().encode(texts)
        return [ids, get_codec().decode(ids)] if and_decode else [ids]

    output_schema = "token_ids ARRAY<INT>" + (", decoded STRING" if and_decode else "")
    return map_columns_in_arrow(
        docs.select("doc_id", sanitised_text().alias("text")),
        ["text"],
        encode_batch,
        output_schema,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and the `decoded` text.

    Special tokens are included in the output. A null list is treated as empty, null or unknown
    ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_codec = _make_codec_factory(encoded, vocabulary)
    valid_ids = F.filter(
        "token_ids", lambda token_id: token_id.between(0, len(vocabulary.strings) - 1)
    )
    ids = encoded.select(
        "doc_id", F.coalesce(valid_ids, F.array()).cast("array<int>").alias("ids")
    )
    return map_columns_in_arrow(
        ids, ["ids"], lambda batch: [get_codec().decode(batch)], "decoded STRING"
    )
