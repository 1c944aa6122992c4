"""Corpus fixtures that every operator must handle."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, make_unique_text

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "key row rank size kept place node first serial words weight count _lane a.b".split()


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return rows with edge-case and long texts, nulls in every column, and duplicate ids and rows."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        (20, make_unique_text(20, 70_000), "en", "books"),
        *[(21, make_unique_text(21, 80), "en", "web")] * 3,
        (21, make_unique_text(22, 80), None, "web"),
        (23, make_unique_text(21, 80), "de", None),
        (None, make_unique_text(21, 80), "en", "web"),
        (None, make_unique_text(24, 80), "en", None),
        (None, None, None, None),
    ]


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, odd_rows, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    extra_columns = {
        name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMN_NAMES
    }
    docs = spark.createDataFrame(odd_rows, DOCUMENT_SCHEMA).withColumns(extra_columns)
    docs.write.parquet(f"{output_dir}/documents.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_docs(spark, odd_corpus_dir) -> DataFrame:
    return spark.read.parquet(f"{odd_corpus_dir}/documents.parquet")


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("no-corpus")
    for name, schema in {
        "documents": DOCUMENT_SCHEMA,
        "pages": "page_id BIGINT, html STRING",
    }.items():
        spark.createDataFrame([], schema).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(params=["odd_corpus_dir", "sample_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def texts(spark, corpus_dir) -> list[tuple[int | None, str]]:
    """Return (doc_id, text) pairs from `corpus_dir`, replacing null texts with empty strings."""
    rows = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    return [(doc_id, text or "") for doc_id, text in rows]
