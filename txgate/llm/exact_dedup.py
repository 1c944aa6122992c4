"""Exact duplicates by progressive refinement, in built-in functions only.

Texts are grouped by length, those that share a length by the hash of their beginning, and only
those that share both are read again and hashed in full. Texts are never shuffled to find that
out: the second scan learns which rows survived from a bit set of fixed size. A row that the bit
set lets through by accident is hashed needlessly, and ends up in a group of its own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txgate.functions.numbers import single_bit_mask
from txgate.llm.documents import (
    WHITESPACE_CHARS,
    document_key,
    select_documents_by_key,
    sanitised_text,
)
from txgate.operators.joins import salted_join
from txgate.sources.workspace import Stage, materialize, staging

# The bit set has at most so many words of 64 bits, which bounds its broadcast.
_BITMAP_WORDS = 2**20


def normalised_text() -> Column:
    """The text with each run of white space as one space. Lone spaces need no replacing."""
    return F.regexp_replace(
        sanitised_text(),
        rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<!\x20))",
        " ",
    )


def mark_exact_duplicates(
    docs: DataFrame, *also: Column, prefix_chars: int = 64
) -> DataFrame:
    """One row per row: `doc_id`, `keep_id`, `group_size`, `kept`, and any columns in `also`.

    Texts are equal if their whole `normalised_text` is; null equals empty. Of each group exactly
    one row is kept, also among repeated rows or ids: one with the smallest id, where null sorts
    last. `prefix_chars` changes the cost but never the result. Other columns are ignored, and an
    empty corpus gives no rows.
    """
    return _flag_duplicates(docs, also, prefix_chars).select(
        "key.doc_id", "keep_id", "group_size", "kept", *(["also.*"] if also else [])
    )


def drop_exact_duplicates(docs: DataFrame, *, prefix_chars: int = 64) -> DataFrame:
    """The rows that `mark_exact_duplicates` keeps, with all their columns."""
    return select_documents_by_key(
        docs, _flag_duplicates(docs, (), prefix_chars).filter("kept")
    )


def _flag_duplicates(
    docs: DataFrame, also: tuple[Column, ...], prefix_chars: int
) -> DataFrame:
    carried = [F.struct(*also).alias("also")] if also else []
    rows = docs.select("doc_id", "text", _row_hash().alias("ticket"), *carried)
    survived = F.col("bits").bitwiseAND(single_bit_mask(F.col("ticket"))) != 0
    place = F.struct(
        document_key().alias("key"), F.monotonically_increasing_id().alias("serial")
    )
    with staging(docs.sparkSession) as stage:
        sieve = _build_candidate_bitmap(
            _find_duplicate_candidates(rows, prefix_chars, stage)
        )
        hashed = materialize(
            rows.withColumn("word", _bitmap_word_index())
            .join(F.broadcast(stage(sieve)), "word", "left")
            .withColumn(
                "digest", F.when(survived, F.unhex(F.sha2(normalised_text(), 256)))
            )
            .withColumn("place", place)
            .drop("doc_id", "text", "ticket", "word", "bits")
        )

    suspects = hashed.filter(F.col("digest").isNotNull())
    groups = suspects.groupBy("digest").agg(
        F.min("place").alias("first"), F.count("*").alias("group_size")
    )
    unique = hashed.filter(F.col("digest").isNull()).withColumns(
        {"first": F.col("place"), "group_size": F.lit(1)}
    )
    grouped = salted_join(suspects, groups, ["digest"], ["place"], weight="group_size")
    return grouped.unionByName(unique).withColumns(
        {
            "key": F.col("place.key"),
            "keep_id": F.col("first.key.doc_id"),
            "kept": F.col("first") == F.col("place"),
        }
    )


def _row_hash() -> Column:
    """A number by which the second scan recognises a row without looking into its text."""
    return F.xxhash64("doc_id", F.octet_length("text"))


def _find_duplicate_candidates(
    rows: DataFrame, prefix_chars: int, stage: Stage
) -> DataFrame:
    """The rows that share first their length, and then their prefix too, with another row."""
    measured = rows.select("ticket", normalised_text().alias("text")).select(
        "ticket",
        F.monotonically_increasing_id().alias("serial"),
        F.octet_length("text").alias("length"),
        F.xxhash64(F.substring("text", 1, prefix_chars)).alias("prefix_hash"),
    )
    same_length = _filter_shared_keys(stage(measured), ["length"])
    return _filter_shared_keys(stage(same_length), ["length", "prefix_hash"])


def _filter_shared_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    shared = rows.groupBy(*keys).count().filter(F.col("count") > 1)
    return salted_join(rows, shared, keys, ["serial"], "left_semi", weight="count")


def _bitmap_word_index() -> Column:
    return F.pmod(F.shiftright("ticket", 6), F.lit(_BITMAP_WORDS))


def _build_candidate_bitmap(survivors: DataFrame) -> DataFrame:
    bits = F.bit_or(single_bit_mask(F.col("ticket")))
    return survivors.groupBy(_bitmap_word_index().alias("word")).agg(bits.alias("bits"))
