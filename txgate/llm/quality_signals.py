"""Compute text quality signals with built-in Spark functions and no shuffle.

Every step is either linear in the text length or a sort. Arrays indexed inside a lambda are
projected as separate columns so that Spark evaluates them once per row, not once per element.

Cheap prefilters reduce the input to the expensive steps: Unicode classes are matched only against
the parts of words that are not plain a-z, and word windows (n-grams) are compared as strings only
when their hashes collide.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txgate.llm.documents import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    sanitised_text,
    extract_words,
)

WINDOW_WORDS = 3
# Enough bits to hold any array index.
_START_BITS = 31

_SYMBOL_PATTERN = "[#*$%&|<>]"
# Captures a word's suffix from its first character outside a-z. The letters are listed explicitly
# because Java then uses a lookup table, which is several times faster than its range check.
_UNUSUAL_ENDING_PATTERN = rf"[{string.ascii_lowercase}{string.whitespace}]*(\S*)"
# Matches the bulk of those suffixes. Rarer characters are counted in the short remainder.
_LOWERCASE_AND_SPACES_PATTERN = r"[\p{Ll} \p{Lo}\p{Lm}\p{M}]+"
# Matches once per word containing anything other than letters and ordinary punctuation.
_IRREGULAR_WORD_PATTERN = (
    rf"(?:[^\p{{L}} \p{{M}}\p{{P}}]|[#*%&@/_\\]|[!?]{{2}})[^{WHITESPACE_CHARS}]*"
)


def measure(docs: DataFrame, passthrough: Column) -> DataFrame:
    """Return `passthrough` as `row`, plus signal counts over the full text (all zero if null)."""
    text = F.col("text")
    tokenized = (
        docs.select(passthrough.alias("row"), sanitised_text().alias("text"))
        .select(
            "row",
            extract_words(text).alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
                "lines"
            ),
            F.concat_ws(
                " ", F.regexp_extract_all(text, F.lit(_UNUSUAL_ENDING_PATTERN))
            ).alias("endings"),
        )
        .withColumn(
            "rare", F.regexp_replace("endings", _LOWERCASE_AND_SPACES_PATTERN, " ")
        )
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": _count_matches("rare", _SYMBOL_PATTERN),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_odd_words": _count_matches("endings", _IRREGULAR_WORD_PATTERN),
        "n_capitals": _count_matches("rare", r"\p{Lu}"),
        "n_digits": _count_matches("rare", r"\p{Nd}"),
        "n_non_letters": _count_matches("rare", r"[^ \p{L}]"),
        "n_punctuation_runs": _count_matches("rare", r"[!?#*$%&|<>]{2,}"),
    }
    words = F.col("words")
    with_counts = tokenized.select(
        "row",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        words,
        _sorted_window_keys(words).alias("marks"),
    )
    windows = _sorted_windows(words, _filter_colliding_keys(F.col("marks")))
    with_candidates = with_counts.select("row", *counts, windows.alias("windows"))
    with_repeats = with_candidates.select(
        "row", *counts, _find_repeated_starts(F.col("windows")).alias("starts")
    )
    return with_repeats.select(
        "row", *counts, _count_covered_words(F.col("starts")).alias("n_repeat_words")
    )


def _count_matches(column: str, pattern: str) -> Column:
    return F.regexp_count(column, F.lit(pattern))


def _window_at(words: Column, start: Column) -> list[Column]:
    return [F.get(words, start + offset) for offset in range(WINDOW_WORDS)]


def _sorted_window_keys(words: Column) -> Column:
    """Return sorted window keys, each packing a partial hash (high bits) and start (low bits)."""

    def pack_key(word: Column, start: Column) -> Column:
        window_hash = F.xxhash64(word, *_window_at(words, start)[1:])
        return F.shiftleft(window_hash, _START_BITS).bitwiseOR(start)

    return F.sort_array(F.transform(words, pack_key))


def _filter_colliding_keys(keys: Column) -> Column:
    """Keep keys whose hash matches an adjacent key's. This retains every repeated window."""

    def has_collision(key: Column, index: Column) -> Column:
        prev_diff, next_diff = (
            F.shiftright(key.bitwiseXOR(F.get(keys, index + offset)), _START_BITS)
            for offset in (-1, 1)
        )
        return (prev_diff == 0) | (next_diff == 0)

    return F.filter(keys, has_collision)


def _sorted_windows(words: Column, keys: Column) -> Column:
    """Return the `words` and `start` of each key's window, sorted so duplicates are adjacent.

    Trailing windows have fewer than `WINDOW_WORDS` words, so they never match another window.
    """

    def build_window(key: Column) -> Column:
        start = key.bitwiseAND(2**_START_BITS - 1).cast("int")
        window_text = F.concat_ws(" ", *_window_at(words, start))
        return F.struct(window_text.alias("words"), start.alias("start"))

    return F.sort_array(F.transform(keys, build_window))


def _find_repeated_starts(windows: Column) -> Column:
    def has_duplicate(window: Column, index: Column) -> Column:
        prev_window = F.get(windows, index - 1)
        next_window = F.get(windows, index + 1)
        return (window["words"] == prev_window["words"]) | (
            window["words"] == next_window["words"]
        )

    return F.sort_array(F.filter(windows, has_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the union of the windows at `starts`, which must be ascending."""
    increments = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(WINDOW_WORDS)
        ),
    )
    return F.aggregate(increments, F.lit(0).cast("long"), lambda acc, x: acc + x)
