"""Test exact deduplication against reference SQL."""

from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.llm.corpora import query_duckdb, make_corpus, make_unique_text
from txgate.llm import exact_dedup, queries
from txgate.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates


def test_query_matches_reference_sql(spark, corpus_dir):
    statement = queries.load_reference_sql(queries.exact_duplicates)
    expected = query_duckdb(statement, documents=queries.read(spark, corpus_dir))
    assert collect_sorted_rows(queries.exact_duplicates(spark, corpus_dir)) == expected


def test_normalizes_only_ascii_whitespace_runs(spark):
    docs = make_corpus(
        spark, ["a b", "a\t\n b", "a\nb", " a b", "A b", "a\xa0b", "ab", None, ""]
    )
    keep_ids = [
        keep_id
        for _, keep_id in collect_sorted_rows(
            mark_exact_duplicates(docs), "doc_id", "keep_id"
        )
    ]
    assert keep_ids == [0, 0, 0, 3, 4, 5, 6, 7, 7]


def test_hashes_full_text_only_when_length_and_prefix_match(spark):
    prefix = make_unique_text(1, 40)
    docs = make_corpus(
        spark,
        [f"{prefix} x", f"{prefix} y", f"z {prefix}", f"{prefix} xyz", f"{prefix} x"],
    )
    flagged = exact_dedup._flag_duplicates(docs, (), 64).withColumn(
        "doc_id", F.col("key.doc_id")
    )
    assert collect_sorted_values(flagged.filter("digest IS NOT NULL"), "doc_id") == [
        0,
        1,
        4,
    ]
    assert collect_sorted_values(flagged.filter("kept"), "doc_id") == [0, 1, 2, 3]


def test_skewed_duplicate_group_is_not_split(spark):
    docs = make_corpus(
        spark, ["same" if doc_id % 3 == 1 else f"t{doc_id}" for doc_id in range(3000)]
    )
    duplicates = mark_exact_duplicates(docs).filter("group_size > 1")
    assert collect_sorted_rows(duplicates) == [
        (doc_id, 1, 1000, doc_id == 1) for doc_id in range(1, 3000, 3)
    ]


def test_dedup_keeps_one_row_per_group_and_preserves_schema(odd_docs):
    deduped = drop_exact_duplicates(odd_docs)
    assert deduped.dtypes == odd_docs.dtypes
    assert collect_sorted_values(deduped, "doc_id") == [
        0,
        *range(2, 10),
        20,
        21,
        21,
        None,
    ]
