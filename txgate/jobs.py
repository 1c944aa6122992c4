"""Registry of the jobs that run on a folder of stored tables, grouped by category."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from txgate.models import amounts, faults, habits, volume
from txgate.plans import (
    consumers,
    dead_letters,
    decoding,
    duplicates,
    estimates,
    lateness,
    ledger,
    offsets,
    quality,
    routing,
    rule_sets,
    snapshots,
    traffic,
)
from txgate.streaming import (
    accounting,
    alerts,
    drills,
    live,
    loading,
    outcomes,
    retries,
    totals,
    users,
)

# A job takes a SparkSession, the data directory and optional keyword arguments.
TableJob = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, list[TableJob]] = {
    "Stream routing": [
        outcomes.stream_route_and_report,
        outcomes.stream_valid_topic,
        outcomes.stream_dead_letter_topic,
        outcomes.stream_duplicates_to_dead_letter,
        outcomes.stream_future_time_guard,
        outcomes.stream_lossless_routing,
        outcomes.late_arrivals_to_dead_letter,
        live.rehearse_broker_job,
    ],
    "Stream monitoring": [
        totals.stream_window_report,
        totals.stream_report_snapshots,
        totals.stream_closed_windows,
        totals.stream_sliding_source_totals,
        totals.stream_identity_counts,
        accounting.stream_delivery_accounting,
        alerts.stream_reject_rate_alerts,
        alerts.approx_heavy_users,
        users.stream_user_totals,
        users.stream_user_sessions,
        retries.stream_reject_retry_pairs,
    ],
    "Recovery drills": [
        drills.restart_after_stop,
        drills.recover_after_crash,
        drills.start_at_latest_offsets,
        drills.resume_after_data_loss,
    ],
    "Batch routing": [
        routing.batch_route_and_report,
        routing.batch_duplicates_to_dead_letter,
        routing.backfill_archive,
        routing.quality_gate_publish,
        routing.route_other_schema,
    ],
    "Single steps": [
        decoding.decode_transactions,
        decoding.parse_event_time,
        decoding.validate_transactions,
        decoding.dedup_first_arrival,
        decoding.check_amount_type,
        decoding.publish_archive_as_json,
    ],
    "Lateness": [
        accounting.stream_late_drops,
        accounting.stream_late_backfill,
        lateness.watermark_jump_culprits,
        lateness.watermark_delay_tradeoff,
        lateness.ingest_lag_percentiles,
    ],
    "Duplicates": [
        duplicates.conflicting_duplicates,
        duplicates.dedup_horizon_tradeoff,
        duplicates.retry_chains,
        duplicates.split_amount_bursts,
        estimates.approx_seen_before,
    ],
    "Data quality": [
        quality.rule_hits_by_hour,
        quality.field_profile,
        quality.payload_schema_drift,
        quality.bad_timestamp_shapes,
        quality.unknown_source_suggestions,
        quality.top_rejected_users,
        quality.amount_drift,
        rule_sets.rule_set_impact,
        rule_sets.validate_by_rules_in_force,
    ],
    "Dead letters": [
        dead_letters.dead_letter_summary,
        dead_letters.repair_dead_letters,
        dead_letters.resolve_dead_letters,
        dead_letters.sample_dead_letters,
        dead_letters.cross_topic_conflicts,
        dead_letters.audit_output_verdicts,
    ],
    "Ledger and stored reports": [
        loading.load_valid_topic,
        ledger.merge_new_transactions,
        snapshots.snapshot_running_totals,
        snapshots.snapshot_changelog,
        snapshots.reconcile_report_with_valid_topic,
        snapshots.upsert_window_totals,
    ],
    "Log health": [
        offsets.offset_gaps,
        offsets.partition_balance,
        offsets.consumer_backlog,
        offsets.commit_latency,
        consumers.trace_consumer_outcomes,
    ],
    "Traffic": [
        traffic.totals_rollup,
        traffic.top_users_per_hour,
        traffic.transaction_running_totals,
        traffic.minute_volume_anomalies,
        traffic.smoothed_minute_counts,
        traffic.source_silences,
        estimates.approx_active_users,
        estimates.approx_amount_quantiles,
    ],
    "Models": [
        amounts.fit_amount_bounds,
        faults.cluster_fault_profiles,
        faults.predict_user_reject_rate,
        volume.forecast_hourly_volume,
        habits.impute_missing_source,
        habits.score_unusual_transactions,
    ],
}

JOBS: dict[str, TableJob] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}
