"""Queries that run each operator over a full stored table with production settings.

When an operator's output is as large as its input, the query returns counts and digests of that
output, which can be used to compare runs or implementations.
"""

import os
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate.llm import bpe, language
from txgate.llm.exact_dedup import mark_exact_duplicates, normalised_text
from txgate.llm.html_text import extract_text
from txgate.llm.mixing import Recipe, cyclic_weights, plan_mix
from txgate.llm.passages import remove_repeated_passages
from txgate.llm.quality import score_quality
from txgate.llm.secret_scan import GENERIC_DETECTORS, find_secrets
from txgate.llm.simhash import SimHash, mark_near_duplicates

MIXING_CONFIG = Recipe(cyclic_weights([3, 1, 2]), budget=1.5, max_epochs=2)
SIMHASH_CONFIG = SimHash(shingle_words=3, max_distance=3, seed=42)
TOKENIZER_FILE = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_production_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load `TOKENIZER_FILE` from `tokenizer_dir`, defaulting to the TOKENIZER_DIR env variable."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_file(Path(directory, TOKENIZER_FILE))


def load_reference_sql(query: Callable) -> str:
    """Load the DuckDB reference SQL from `sql/` for the query's columns that follow fixed rules."""
    return (
        files(__package__)
        .joinpath(f"sql/{query.__name__}.sql")
        .read_text(encoding="utf-8")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents, then predict the language of every document.

    Documents with a null id are excluded from both the training and held-out sets.
    """
    docs = read(spark, data_dir)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = language.train_language_model(docs.filter(fold != 2))
    return language.identify_languages(docs, model).select(
        "doc_id",
        fold.eqNullSafe(2).alias("held_out"),
        "lang_pred",
        "score",
        "languages",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix."""
    return plan_mix(read(spark, data_dir), MIXING_CONFIG)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every page."""
    return extract_text(read(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and its near-duplicate component."""
    marked = mark_near_duplicates(read(spark, data_dir), SIMHASH_CONFIG)
    return marked.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, filter result and probability of being good."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = score_quality(read(spark, data_dir))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of generic secrets, plus the spans of all secrets, per document.

    `spans` cover full matches, including keywords; `value_spans` cover only the secret values.
    """
    generic_kinds = [detector.kind for detector in GENERIC_DETECTORS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column, start_field: str = "start") -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s[start_field], s["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(read(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        format_spans(F.col("secrets"), "value_start").alias("value_spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in an earlier document, returning the text and the removed spans."""
    return remove_repeated_passages(read(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy and add a digest of its normalised text."""
    digest = F.sha2(normalised_text(), 256).alias("text_sha256")
    return mark_exact_duplicates(read(spark, data_dir), digest)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    vocabulary = load_production_vocabulary(tokenizer_dir)
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.encode(read(spark, data_dir), vocabulary, and_decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
