"""Test source mixing against a pure Python queue simulation."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.llm.corpora import make_unique_text
from txgate.llm import queries
from txgate.llm.documents import document_key
from txgate.llm.mixing import Recipe, mix_sources, named_weights, plan_mix


def reference_targets(sizes: Counter) -> dict:
    """Cap each target at twice its source size, redistributing the excess until all targets fit."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)}
    capped = {}
    while True:
        remaining_budget = Fraction(3, 2) * sizes.total() - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped | shares
        for source in sources_over_cap:
            capped[source] = Fraction(2 * sizes[source])
            del weights[source]


def test_query_matches_queue_simulation(spark, corpus_dir):
    sampling_key = F.xxhash64(F.lit(0), document_key())
    rows = (
        queries.read(spark, corpus_dir)
        .orderBy(sampling_key)
        .select("doc_id", "source", "text")
        .collect()
    )
    docs = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, source, text in rows
    ]
    sizes = Counter()
    cumulative_sizes = Counter()
    entries = []
    for _, source, size in docs:
        sizes[source] += size
    targets = reference_targets(sizes)
    for doc_id, source, size in docs * 2:
        cumulative_sizes[source] += size
        entries.append(
            (
                cumulative_sizes[source] / targets[source],
                source or "",
                len(entries),
                doc_id,
                size,
            )
        )
    sampled_words = Counter()
    remaining_budget = 1.5 * sizes.total()
    for *_, doc_id, size in sorted(entries):
        remaining_budget -= size
        sampled_words[doc_id] += size if remaining_budget >= 0 else 0

    plan = queries.source_mix(spark, corpus_dir).collect()
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == Counter(docs)
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.doc_id] -= row.taken
    assert not any(sampled_words.values())


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a corpus of ten-word documents skewed toward one source."""
    sources = ["web"] * 700 + ["books"] * 200 + [None] * 100 + ["spam"] * 200
    rows = [
        (doc_id, make_unique_text(doc_id, 10), source)
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")


WEIGHTS = named_weights({"web": 1, "books": 2, None: 1})


def test_mix_prefixes_match_target_proportions(lopsided):
    mixed = collect_sorted_rows(
        mix_sources(lopsided, Recipe(WEIGHTS, 0.5, 2)), "position", "document.source"
    )
    assert [position for position, _ in mixed] == list(range(600))
    for length in (4, 40, 600):
        counts = Counter(source for _, source in mixed[:length])
        assert counts == {"web": length / 4, "books": length / 2, None: length / 4}


def test_sampling_depends_on_seed_not_partitioning(lopsided):
    def get_sampled_ids(docs, seed):
        plan = plan_mix(docs, Recipe(WEIGHTS, 0.2, seed=seed))
        return collect_sorted_values(plan.filter("copies > 0"), "doc_id")

    baseline_ids = get_sampled_ids(lopsided, 1)
    assert baseline_ids == get_sampled_ids(lopsided.repartition(7), 1)
    assert baseline_ids != get_sampled_ids(lopsided, 2)


def test_excess_budget_repeats_weighted_sources_for_max_epochs(lopsided):
    plan = plan_mix(lopsided, Recipe(WEIGHTS, budget=9, max_epochs=3))
    copies = collect_sorted_rows(plan.select("source", "copies").distinct())
    assert copies == [("books", 3), ("spam", 0), ("web", 3), (None, 3)]


def test_mix_preserves_schema_and_matches_planned_counts(odd_docs):
    planned_counts = Counter()
    for doc_id, copies in collect_sorted_rows(
        plan_mix(odd_docs, queries.MIXING_CONFIG), "doc_id", "copies"
    ):
        planned_counts[doc_id] += copies
    mixed = mix_sources(odd_docs, queries.MIXING_CONFIG).select("document.*")
    assert mixed.dtypes == odd_docs.dtypes
    assert Counter(collect_sorted_values(mixed, "doc_id")) == planned_counts


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        named_weights({"web": -1})
