"""Test that models beat naive baselines on holdout data and handle edge-case and empty tables."""

import math
from collections import Counter
from random import Random
from statistics import fmean

import numpy as np
import pytest

from tests import odd_tables
from tests.builders import (
    time_at,
    make_message_rows,
    payload,
    iso_timestamp_at,
    write_tables,
)
from tests.compare import query_rows, collect_sorted_rows, collect_sorted_values
from txgate.models.faults import cluster_fault_profiles, predict_user_reject_rate
from txgate.models.habits import impute_missing_source, score_unusual_transactions
from txgate.models.volume import forecast_hourly_volume
from txgate.transactions import SOURCES

HOUR, WEEK_HOURS = 3600, 168
LAST_WEEK_START_SQL = "(SELECT max(ingest_date) - 6 FROM archive)"
INVALID_FIELD_OVERRIDES = [
    {"amount": 0},
    {"source": "fax"},
    {"time": "soon"},
    {"amount": None},
    {"source": None},
]


def make_patterned_archive() -> list[tuple]:
    """Build four weeks of rows with daytime peaks and per-user source, amount and error patterns."""
    rng, rows = Random(0), []
    for hour in range(-4 * WEEK_HOURS, 0):
        for _ in range(
            rng.randint(8, 16) if 8 <= hour % 24 < 20 else rng.randint(0, 2)
        ):
            user = rng.randrange(60)
            second = hour * HOUR + rng.randrange(HOUR)
            amount = int(10 ** (2 + user % 4) * rng.uniform(0.8, 1.2))
            fields = {
                "amount": amount,
                "time": iso_timestamp_at(second),
                "source": SOURCES[user % 3],
            }
            if rng.random() < (0.4 if user < 20 else 0.01):
                fields |= INVALID_FIELD_OVERRIDES[user % 5]
            rows.append(
                (7, len(rows), time_at(second), f"user {user}", *fields.values())
            )
    return rows + odd_tables.build_edge_case_tables()["txn_archive"]


@pytest.fixture(scope="module")
def habitual_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("habitual"), txn_archive=make_patterned_archive()
    )


@pytest.fixture(params=["habitual", "sample"])
def history_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_clusters_explain_at_least_half_of_error_profile_variance(spark, history_dir):
    query = """
        SELECT user_id, count(*), flatten(list(validation_errors)) FROM archive
        WHERE user_id <> '' AND NOT is_valid GROUP BY ALL HAVING count(*) >= 3
    """
    users = query_rows(history_dir, query)
    assignments = collect_sorted_rows(cluster_fault_profiles(spark, history_dir))
    assert [row[:2] for row in assignments] == [row[:2] for row in users]

    error_codes = sorted({code for *_, errors in users for code in errors})
    profiles = np.array(
        [[errors.count(code) / n for code in error_codes] for _, n, errors in users]
    )
    labels = np.array([cluster_id for *_, cluster_id in assignments])
    clusters = [profiles[labels == label] for label in set(labels)]
    assert set(labels) <= {0, 1, 2, 3}
    assert len(set(zip(map(tuple, profiles), labels))) == len(set(map(tuple, profiles)))
    within_cluster_sse = sum(
        len(cluster) * cluster.var(axis=0).sum() for cluster in clusters
    )
    assert within_cluster_sse <= len(profiles) * profiles.var(axis=0).sum() / 2


def test_clusters_do_not_depend_on_row_order(spark, habitual_dir, tmp_path):
    reversed_dir = write_tables(tmp_path, txn_archive=make_patterned_archive()[::-1])
    clusters = [
        collect_sorted_rows(cluster_fault_profiles(spark, data_dir))
        for data_dir in (habitual_dir, reversed_dir)
    ]
    assert clusters[0] == clusters[1]


def test_forecast_beats_seasonal_naive_baseline(spark, history_dir):
    query = "SELECT date_trunc('hour', event_time), count(*) FROM accepted_history GROUP BY ALL"
    hourly_counts = Counter(dict(query_rows(history_dir, query)))
    week = time_at(WEEK_HOURS * HOUR) - time_at(0)
    forecasts = collect_sorted_rows(forecast_hourly_volume(spark, history_dir))

    assert len(forecasts) == WEEK_HOURS
    assert query_rows(history_dir, f"SELECT {LAST_WEEK_START_SQL}::TIMESTAMP") == [
        (forecasts[0][0],)
    ]
    assert all(
        row[1:3] == (hourly_counts[row[0]], hourly_counts[row[0] - week])
        for row in forecasts
    )
    mae = fmean(abs(forecast - actual) for _, actual, _, forecast in forecasts)
    assert mae < fmean(abs(week_ago - actual) for _, actual, week_ago, _ in forecasts)


def test_source_imputation_beats_majority_class_baseline(spark, history_dir):
    expected_sql = f"""
        SELECT partition_id, log_offset, source FROM accepted_history
        WHERE source IS NULL OR ingest_time >= {LAST_WEEK_START_SQL}
    """
    mode_sql = f"SELECT mode(source) FROM accepted_history WHERE ingest_time < {LAST_WEEK_START_SQL}"
    ((baseline_source,),) = query_rows(history_dir, mode_sql)
    rows = collect_sorted_rows(impute_missing_source(spark, history_dir))

    assert [row[:3] for row in rows] == query_rows(history_dir, expected_sql)
    labeled_pairs = [(source, predicted) for *_, source, predicted in rows if source]
    accuracy = fmean(source == predicted for source, predicted in labeled_pairs)
    assert (
        accuracy
        >= fmean(source == baseline_source for source, _ in labeled_pairs) + 0.2
    )


def test_predicted_reject_rates_beat_global_rate_baseline(spark, history_dir):
    from_clause = "FROM archive WHERE user_id <> '' AND ingest_time"
    ((baseline_rate,),) = query_rows(
        history_dir,
        f"SELECT avg((NOT is_valid)::INT) {from_clause} < {LAST_WEEK_START_SQL}",
    )
    expected_sql = f"SELECT user_id, count(*), count(error_reason) {from_clause} >= {LAST_WEEK_START_SQL} GROUP BY 1"
    predictions = collect_sorted_rows(predict_user_reject_rate(spark, history_dir))

    def sum_squared_errors(count: int, rejected: int, rate: float) -> float:
        return rejected * (1 - rate) ** 2 + (count - rejected) * rate**2

    assert [row[:3] for row in predictions] == query_rows(history_dir, expected_sql)
    model_error = sum(sum_squared_errors(*row[1:]) for row in predictions)
    assert model_error < sum(
        sum_squared_errors(*row[1:3], baseline_rate) for row in predictions
    )


@pytest.mark.parametrize(
    ("model", "columns", "source"),
    [
        (forecast_hourly_volume, ("hour_start", "forecast_count"), "fax"),
        (predict_user_reject_rate, ("user_id", "predicted_rate"), "fax"),
        (
            impute_missing_source,
            ("partition_id", "log_offset", "predicted_source"),
            "pos",
        ),
    ],
)
def test_holdout_week_does_not_leak_into_training(
    spark, habitual_dir, tmp_path, model, columns, source
):
    altered_rows = [
        (
            (*row[:-1], source)
            if row[2] >= time_at(-WEEK_HOURS * HOUR) and row[-1] == "web"
            else row
        )
        for row in make_patterned_archive()
    ]
    altered_dir = write_tables(tmp_path, txn_archive=altered_rows)
    before, after = (
        collect_sorted_rows(model(spark, data_dir), *columns)
        for data_dir in (habitual_dir, altered_dir)
    )
    assert [row[:-1] for row in after] == [row[:-1] for row in before]
    assert [row[-1] for row in after] == pytest.approx([row[-1] for row in before])


def test_deviations_from_user_history_get_high_anomaly_scores(spark, tmp_path):
    noon = 12 * HOUR
    cases = {
        "usual": payload("user 24", noon, amount=100, source="mobile"),
        "large": payload("user 24", noon + 1, amount=100_000, source="mobile"),
        "other source": payload("user 24", noon + 2, amount=100, source="pos"),
        "at night": payload("user 24", 2 * HOUR, amount=100, source="mobile"),
        "large as usual": payload("user 27", noon, amount=100_000, source="mobile"),
        "newcomer": payload("new", noon, amount=3000),
    }
    messages = make_message_rows(
        [*cases.values(), cases["usual"], payload(amount=0), None]
    )
    data_dir = write_tables(
        tmp_path, txn_archive=make_patterned_archive(), txn_messages=messages
    )
    rows = score_unusual_transactions(spark, data_dir).orderBy("log_offset").collect()
    scored = dict(zip(cases, rows, strict=True))

    assert [name for name, row in scored.items() if row.is_unusual] == ["large"]
    assert scored["usual"].usual_amount == pytest.approx(100, rel=0.1)
    assert scored["other source"].source_surprise > 3 > scored["usual"].score
    assert scored["at night"].hour_surprise > scored["usual"].hour_surprise + 1
    assert scored["newcomer"].history == 0


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_predictions_stay_in_range_on_edge_case_and_empty_tables(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)

    def collect_predictions(model, column: str) -> list:
        return collect_sorted_values(model(spark, data_dir), column)

    assert set(collect_predictions(cluster_fault_profiles, "cluster_id")) <= {
        0,
        1,
        2,
        3,
    }
    assert set(collect_predictions(impute_missing_source, "predicted_source")) <= set(
        SOURCES
    )
    assert all(
        0 <= rate <= 1
        for rate in collect_predictions(predict_user_reject_rate, "predicted_rate")
    )
    assert all(
        0 <= n < math.inf
        for n in collect_predictions(forecast_hourly_volume, "forecast_count")
    )
    scores = collect_predictions(score_unusual_transactions, "score")
    assert all(0 <= score < math.inf for score in scores)
    assert [(len(scores),)] == query_rows(
        data_dir, "SELECT count(*) FROM accepted_input"
    )
