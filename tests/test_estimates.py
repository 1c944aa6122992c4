"""Test that estimates and samples stay within their documented bounds against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

from tests.builders import make_message_rows, payload, write_tables
from tests.compare import query_rows, collect_sorted_rows, collect_sorted_values
from txgate.plans import estimates
from txgate.plans.dead_letters import sample_dead_letters
from txgate.streaming.alerts import approx_heavy_users


def test_approx_active_users_error_is_within_five_percent(spark, data_dir):
    exact = query_rows(
        data_dir,
        """
        SELECT grain, CASE grain WHEN 'hour' THEN date_trunc('hour', event_time)
                                 WHEN 'day' THEN date_trunc('day', event_time) END,
               count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM accepted_history)
        GROUP BY ALL
        """,
    )
    estimated = collect_sorted_rows(estimates.approx_active_users(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_approx_quantiles_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = query_rows(
        data_dir,
        """
        SELECT event_time::DATE, source_label, list(amount ORDER BY amount)
        FROM accepted_history GROUP BY ALL
        """,
    )
    estimated = collect_sorted_rows(estimates.approx_amount_quantiles(spark, data_dir))
    for row, (day, source, amounts) in zip(estimated, exact, strict=True):
        assert row[:5] == (day, source, len(amounts), amounts[0], amounts[-1])
        assert list(row[5:]) == sorted(row[5:])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[5:], strict=True):
            assert estimate in amounts
            assert (
                bisect_left(amounts, estimate) <= (quantile + 0.005) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, estimate) >= (quantile - 0.005) * len(amounts) - 1
            )


def test_approx_seen_before_has_no_false_negatives_and_bounded_false_positives(
    spark, data_dir
):
    exact = query_rows(
        data_dir,
        """
        SELECT user_id, raw_timestamp, count(*), bool_or(seen IS NOT NULL)
        FROM input
        LEFT JOIN (SELECT DISTINCT user_id, raw_timestamp, true AS seen FROM valid_topic)
            USING (user_id, raw_timestamp)
        WHERE user_id IS NOT NULL AND raw_timestamp IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimated = collect_sorted_rows(estimates.approx_seen_before(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    confusion_matrix = Counter(
        (actual[3], predicted[3]) for actual, predicted in zip(exact, estimated)
    )
    assert confusion_matrix[True, False] == 0
    assert (
        confusion_matrix[False, True]
        <= 0.02 * (confusion_matrix[False, True] + confusion_matrix[False, False]) + 5
    )


def assert_heavy_users_within_bounds(spark, data_dir: str) -> None:
    reference_sql = (
        "SELECT user_id, count(*) FROM input WHERE user_id <> '' GROUP BY ALL"
    )
    exact_counts = Counter(dict(query_rows(data_dir, reference_sql)))
    error_bound = exact_counts.total() / 1000
    heavy_users = collect_sorted_rows(approx_heavy_users(spark, data_dir))
    assert {user for user, *_ in heavy_users} >= {
        user for user, n in exact_counts.items() if n >= 2 * error_bound
    }
    for user, estimate, total in heavy_users:
        assert total == exact_counts.total()
        assert (
            exact_counts[user] >= error_bound
            and abs(estimate - exact_counts[user]) <= error_bound
        )


def test_detects_heavy_users(spark, data_dir):
    assert_heavy_users_within_bounds(spark, data_dir)


def test_detects_heavy_users_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    users = [
        "flood" if n % 3 == 0 else "edge" if n % 300 == 1 else n for n in range(90_000)
    ]
    messages = make_message_rows([payload(user) for user in users])
    assert_heavy_users_within_bounds(
        spark, write_tables(tmp_path, txn_messages=messages)
    )


def test_samples_up_to_twenty_dead_letters_per_reason(spark, data_dir):
    dead_letters = query_rows(
        data_dir,
        """
        SELECT partition_id, log_offset, coalesce(nullif(stored_reason, ''), 'UNREADABLE') AS why,
               count(*) OVER (PARTITION BY why)
        FROM dead_letters
        """,
    )
    sample = collect_sorted_rows(sample_dead_letters(spark, data_dir))
    assert len(set(sample)) == len(sample) and set(sample) <= set(dead_letters)
    expected_sizes = {reason: min(size, 20) for _, _, reason, size in dead_letters}
    assert Counter(reason for _, _, reason, _ in sample) == expected_sizes


def test_sample_is_uniform_and_depends_on_seed_but_not_row_order(spark, tmp_path):
    dead_letters = make_message_rows([payload(error_reason="INVALID_SOURCE")] * 4000)
    forward_dir = write_tables(tmp_path / "forwards", dlq_messages=dead_letters)
    reversed_dir = write_tables(tmp_path / "backwards", dlq_messages=dead_letters[::-1])

    def sample_offsets(data_dir: str, seed: int) -> list[int]:
        return collect_sorted_values(
            sample_dead_letters(spark, data_dir, 400, seed), "log_offset"
        )

    offsets = sample_offsets(forward_dir, 1)
    assert offsets == sample_offsets(reversed_dir, 1) != sample_offsets(forward_dir, 2)
    quartile_counts = Counter(offset // 1000 for offset in offsets)
    assert all(70 <= quartile_counts[quartile] <= 130 for quartile in range(4))
