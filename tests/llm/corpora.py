"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.compare import collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  two",
    "no\xa0break and\x1cseparator\x85too",
    "ÉCOLE école ΟΔΟΣ İstanbul ẞ é 😀😀 漢字かな",
    "a\nb\na\n\n \n \na\r\na",
    "\0 null byte",
    "123 456 !!",
]


def make_unique_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no word sequence with texts from other seeds."""
    rng = random.Random(seed)
    letters = "etaoinshrdlucm"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"{word}{position}"
    return " ".join(words)


def make_corpus(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a DataFrame of the texts with sequential document ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")


def query_duckdb(statement: str, **tables: DataFrame) -> list[tuple]:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return collect_sorted_rows(connection.sql(statement).to_arrow_table())


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
