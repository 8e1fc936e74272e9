"""Each job against its reference SQL (DuckDB) over the same tables, as bags of rows."""

import os

import pytest

import compare as C
from histolog import jobs
from histolog.plans import log_sql as L

PAIRS = {
    "event_timestamps": L.EVENT_TIMESTAMPS_SQL,
    "accessioning_finish": L.ACCESSIONING_FINISH_SQL,
    "accessioning_start_access": L.ACCESSIONING_START_ACCESS_SQL,
    "accessioning_start_manual": L.ACCESSIONING_START_MANUAL_SQL,
    "accessioning_log": L.ACCESSIONING_LOG_SQL,
    "accessioning_stage_counts": L.ACCESSIONING_STAGE_COUNTS_SQL,
    "grossing_finish": L.GROSSING_FINISH_SQL,
    "grossing_start": L.GROSSING_START_SQL,
    "container_archived": L.CONTAINER_ARCHIVED_SQL,
    "container_retrieved": L.CONTAINER_RETRIEVED_SQL,
    "parse_duration_minutes": L.PROCESSING_DURATIONS_SQL,
    "unreadable_processing_durations": L.UNREADABLE_DURATIONS_SQL,
    "processing": L.PROCESSING_SQL,
    "decalcination": L.DECALCINATION_SQL,
    "manual_embedding": L.MANUAL_EMBEDDING_SQL,
    "automatic_embedding": L.AUTOMATIC_EMBEDDING_SQL,
    "embedding_coordination": L.EMBEDDING_COORDINATION_SQL,
    "automatic_staining": L.AUTOMATIC_STAINING_SQL,
    "manual_staining": L.MANUAL_STAINING_SQL,
    "ihc_staining": L.IHC_STAINING_SQL,
    "scanning": L.SCANNING_SQL,
    "case_dispatch_recipients": L.CASE_DISPATCH_RECIPIENTS_SQL,
    "case_assignment": L.CASE_ASSIGNMENT_SQL,
    "case_reassignment": L.CASE_REASSIGNMENT_SQL,
    "dispatch_reassignment_rate": L.DISPATCH_REASSIGNMENT_RATE_SQL,
    "sectioning_profile": L.SECTIONING_PROFILE_SQL,
    "sectioning_batches": L.SECTIONING_BATCHES_SQL,
    "sectioning_batch_summary": L.SECTIONING_BATCH_SUMMARY_SQL,
    "sectioning_median_time_per_item": L.SECTIONING_MEDIAN_SQL,
    "sectioning_batch_bounds": L.SECTIONING_BATCH_BOUNDS_SQL,
    "sectioning_quick": L.SECTIONING_QUICK_SQL,
    "sectioning_open_start": L.SECTIONING_OPEN_START_SQL,
    "sectioning_open_end": L.SECTIONING_OPEN_END_SQL,
    "translate_event_log": L.TRANSLATE_EVENT_LOG_SQL,
    "translate_event_log_clean": L.TRANSLATE_EVENT_LOG_CLEAN_SQL,
    "translate_event_log_case_tokens": L.TRANSLATE_EVENT_LOG_CASE_TOKENS_SQL,
    "actor_daily_workload": L.ACTOR_DAILY_WORKLOAD_SQL,
    "workstation_hourly_load": L.WORKSTATION_HOURLY_LOAD_SQL,
    "dedupe_lis_events": L.DEDUPE_LIS_EVENTS_SQL,
    "duplicate_event_rows": L.DUPLICATE_EVENT_ROWS_SQL,
    "unmatched_event_rows": L.UNMATCHED_EVENT_ROWS_SQL,
    "orphan_accesses": L.ORPHAN_ACCESSES_SQL,
    "actor_previous_action": L.ACTOR_PREVIOUS_ACTION_SQL,
    "actor_gap_to_next": L.ACTOR_GAP_TO_NEXT_SQL,
    "validate_lis_events": L.VALIDATE_LIS_EVENTS_SQL,
    "archive_retrieval_lag": L.ARCHIVE_RETRIEVAL_LAG_SQL,
    "late_arrival_report": L.LATE_ARRIVAL_REPORT_SQL,
    "merge_late_events": L.MERGE_LATE_EVENTS_SQL,
    "activity_event_counts": L.ACTIVITY_EVENT_COUNTS_SQL,
    "case_throughput_times": L.CASE_THROUGHPUT_TIMES_SQL,
    "activity_durations": L.ACTIVITY_DURATIONS_SQL,
    "directly_follows_counts": L.DIRECTLY_FOLLOWS_COUNTS_SQL,
    "handover_counts": L.HANDOVER_COUNTS_SQL,
    "trace_variants": L.TRACE_VARIANTS_SQL,
    "lab_monthly_volume": L.LAB_MONTHLY_VOLUME_SQL,
    "open_case_backlog": L.OPEN_CASE_BACKLOG_SQL,
    "dst_local_times": L.DST_LOCAL_TIMES_SQL,
    "case_waiting_times": L.CASE_WAITING_TIMES_SQL,
    "technician_weekly_throughput": L.TECHNICIAN_WEEKLY_THROUGHPUT_SQL,
    "stain_turnaround": L.STAIN_TURNAROUND_SQL,
    "activity_queues": L.ACTIVITY_QUEUES_SQL,
    "event_log_changes": L.EVENT_LOG_CHANGES_SQL,
    "streaming_row_activities": L.STREAMING_ROW_ACTIVITIES_SQL,
    "streaming_case_progress": L.STREAMING_CASE_PROGRESS_SQL,
    "streaming_hourly_counts": L.STREAMING_HOURLY_COUNTS_SQL,
    "streaming_actor_sessions": L.STREAMING_ACTOR_SESSIONS_SQL,
    "streaming_dedupe_events": L.STREAMING_DEDUPE_EVENTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_equals_reference_sql(spark, data_root, folder, name):
    d = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, d)
    got = C.spark_rows(df)
    want = C.duck_rows(C.duck(d), PAIRS[name], df.columns)
    assert C.same_bag(got, want), C.diff(got, want)
