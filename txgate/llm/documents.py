"""What the operators mean by a word and a document, and how verdicts get back to whole rows.

Operators work on a few columns of their own and touch the caller's other columns only here,
packed into one struct, so no name can clash.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def sanitised_text(name: str = "text") -> Column:
    """A text column with null read as empty, and bytes that are not UTF-8 as U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def extract_words(text: Column) -> Column:
    """The matches of `WORD`. Java's own class for white space is the same, and faster."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def document_key() -> Column:
    """Identifies a document even where ids are null or repeated. Sorts by id, null last."""
    return F.struct(
        F.col("doc_id").isNull().alias("has_no_id"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def row_struct() -> Column:
    """All columns in one struct, `row`."""
    return F.struct("*").alias("row")


def prepare_rows_for_join(keyed: DataFrame, docs: DataFrame, key: Column) -> DataFrame:
    """Each `key` of the corpus once, with its whole `row`, ready to be joined with `keyed`.

    Of rows with the same key, the first by its other columns, written as JSON, stands for all.
    Every task drops its own repeats, and then the texts are shuffled once.
    """
    # A stored key differs in which fields may be null. Left to the join, that cast would hide
    # that the rows are already partitioned by their key.
    rows = docs.select(
        key.cast(keyed.schema["key"].dataType).alias("key"), row_struct()
    )
    by_content = Window.partitionBy("key").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    ranked = rows.withColumn("rank", F.row_number().over(by_content))
    return ranked.filter(F.col("rank") == 1).drop("rank")


def select_documents_by_key(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """One whole row of the corpus for each document `key` in `chosen`."""
    return (
        chosen.select("key")
        .join(prepare_rows_for_join(chosen, docs, document_key()), "key")
        .select("row.*")
    )
