"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the previous stage's output. All stages except the last preserve the input
schema. See each stage's operator for how it handles null, empty and long texts, null and duplicate
ids, duplicate rows, extra columns and empty tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate.llm import bpe
from txgate.llm.exact_dedup import drop_exact_duplicates
from txgate.llm.mixing import mix_sources
from txgate.llm.quality import drop_low_quality
from txgate.llm.queries import (
    MIXING_CONFIG,
    SIMHASH_CONFIG,
    load_production_vocabulary,
    read,
)
from txgate.llm.simhash import drop_near_duplicates
from txgate.sources.workspace import materialize, staging


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts. Duplicates get the same result."""
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per SimHash cluster."""
    return drop_near_duplicates(docs, SIMHASH_CONFIG)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document into the mix at most twice, excluding documents with no words."""
    return mix_sources(docs, MIXING_CONFIG).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids (empty for null or empty text), their count and the decoded text's hash."""
    return bpe.encode(docs, load_production_vocabulary(), and_decode=True).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to the shared directory."""
    docs = read(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with staging(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
