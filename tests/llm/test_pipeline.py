"""Test the pipeline end to end, along with invariants shared by all queries."""

import re
from collections import Counter
from functools import partial

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.llm.corpora import DOCUMENT_SCHEMA, make_unique_text
from txgate.llm import queries
from txgate.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from txgate.llm.mixing import mix_sources, plan_mix
from txgate.llm.quality import drop_low_quality
from txgate.llm.simhash import drop_near_duplicates, mark_near_duplicates
from txgate.session import with_settings
from txgate.sources import workspace
from txgate.sources.workspace import materialize


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_texts = [make_unique_text(seed, 300) for seed in range(30)]
    low_quality_texts = [
        " ".join(f"{word}$$$" for word in text.split()) for text in clean_texts[:4]
    ]
    texts = [
        *clean_texts,
        clean_texts[0].replace(" ", "\n ", 5),
        clean_texts[1].capitalize(),
        *low_quality_texts,
        "short",
        None,
    ]
    rows = [(doc_id, text, "en", f"s{doc_id % 2}") for doc_id, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    stage_dfs = [queries.read(spark, str(tmp_path))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    _, filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = (
        collect_sorted_values(df, "doc_id") for df in stage_dfs
    )

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert filtered_ids == list(range(32))
    assert exact_dedup_ids == [*range(30), 31]
    assert near_dedup_ids == list(range(30))
    assert Counter(doc_id % 2 for doc_id in mixed_ids) == {0: 30, 1: 15}
    assert encoded_ids == mixed_ids
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path))
    ) == collect_sorted_rows(stage_dfs[-1])


def test_pipeline_handles_edge_case_rows(spark, odd_corpus_dir):
    encoded = corpus_pipeline.run(spark, odd_corpus_dir)
    assert set(collect_sorted_values(encoded, "doc_id")) == {20, 21, None}


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.source_mix,
        queries.page_texts,
        queries.simhash_components,
        queries.document_quality,
        queries.document_secrets,
        queries.repeated_passages,
        queries.exact_duplicates,
        queries.token_round_trip,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize(
    "operator",
    [
        mark_exact_duplicates,
        mark_near_duplicates,
        partial(plan_mix, recipe=queries.MIXING_CONFIG),
    ],
)
def test_row_numbering_operators_are_deterministic_under_task_retries(spark, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("planned loss of a task")

    rows = [
        (doc_id, make_unique_text(doc_id % 20, 10), "en", f"s{doc_id % 3}")
        for doc_id in range(60)
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    assert collect_sorted_rows(
        operator(docs.mapInArrow(fail_first_attempt, docs.schema))
    ) == collect_sorted_rows(operator(docs))


@pytest.mark.parametrize(
    ("operator", "shuffles"),
    [
        (drop_low_quality, 0),
        (drop_exact_duplicates, 1),
        (drop_near_duplicates, 1),
        (partial(mix_sources, recipe=queries.MIXING_CONFIG), 1),
    ],
)
def test_full_rows_are_shuffled_at_most_once(
    spark, odd_corpus_dir, operator, shuffles, capsys
):
    session = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    operator(queries.read(session, odd_corpus_dir)).explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*\brow#", capsys.readouterr().out))
        == shuffles
    )


@pytest.mark.parametrize("query", [queries.document_quality, queries.exact_duplicates])
def test_physical_plans_contain_no_python_operators(
    spark, odd_corpus_dir, query, monkeypatch, capsys
):
    original_stage = workspace._stage

    def explain_and_stage(staging_dir, df):
        df.explain()
        return original_stage(staging_dir, df)

    monkeypatch.setattr(workspace, "_stage", explain_and_stage)
    query(spark, odd_corpus_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not any(keyword in plans for keyword in ("Python", "Pandas", "Arrow", "RDD"))
