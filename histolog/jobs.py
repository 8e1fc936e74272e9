"""Runnable jobs: each reads the audit tables of a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds
``lis_events.parquet``, ``lis_access.parquet`` and ``lis_events_late.parquet``.
Jobs that write tables write them under the session's shared folder
(:func:`histolog.session.shared_dir`) and return what they wrote, read back.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histolog import schema as S
from histolog.config import DEFAULT
from histolog.plans import accessioning as acc
from histolog.plans import audit, dispatch, forecast, graph, grouped, ingest, mining, nightly, pseudonyms, rows, sectioning, slides
from histolog.plans import translate as tr
from histolog.session import new_output_dir, shared_dir
from histolog.sources.lis import read_events, read_late, read_source, read_tables, table_path
from histolog.sources.sinks import write_log, write_partitioned_log, write_sorted
from histolog.sources.store import TableVersions, files_id
from histolog.sources.xes import read_xes, write_xes
from histolog.streaming import jobs as streams


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, table_path(data_dir, "lis_events"), DEFAULT)


# --- activity 20 ---------------------------------------------------------------


def accessioning_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accessioning finishes: every registration and manual requisition row."""
    return rows.accessioning_finish(_events(spark, data_dir))


def accessioning_start_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accessioning starts from the earliest access before registration."""
    events, access = read_tables(spark, data_dir)
    return acc.accessioning_start_access(events, access)


def accessioning_start_manual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manual requisition starts from the user's previous registration-related entry."""
    events, access = read_tables(spark, data_dir)
    return acc.accessioning_start_manual(events, access)


def accessioning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the accessioning stages and of their union."""
    events, access = read_tables(spark, data_dir)
    return acc.accessioning_stage_counts(spark, events, access)


# --- activities 30-59 -------------------------------------------------------------


def grossing_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grossing finishes of macro and re-grossing rows."""
    return grouped.grossing_finish(_events(spark, data_dir))


def grossing_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grossing starts from the earliest access before the user's finish."""
    events, access = read_tables(spark, data_dir)
    return grouped.grossing_start(events, access)


def container_archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest archiving of remaining material per case and user."""
    return grouped.container_archived(_events(spark, data_dir))


def container_retrieved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest retrieval from the archive per case and user."""
    return grouped.container_retrieved(_events(spark, data_dir))


def parse_duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing program texts with their duration in whole minutes."""
    return grouped.processing_durations(_events(spark, data_dir))


def unreadable_processing_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing program texts without a readable duration."""
    return grouped.unreadable_processing_durations(_events(spark, data_dir))


def processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tissue processing start and finish per block."""
    return grouped.processing(_events(spark, data_dir))


def decalcination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decalcification events per row."""
    return rows.decalcination(_events(spark, data_dir))


def manual_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manual embedding events per row."""
    return rows.manual_embedding(_events(spark, data_dir))


def automatic_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic embedding start and finish per block."""
    return grouped.automatic_embedding(_events(spark, data_dir))


def embedding_coordination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordination instant per block."""
    return grouped.embedding_coordination(_events(spark, data_dir))


# --- sectioning (60) ------------------------------------------------------------------


def sectioning_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per technician: scans, mean gap, department, threshold and mode."""
    return sectioning.sectioning_profile(_events(spark, data_dir))


def sectioning_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scan with its work batch number."""
    return sectioning.sectioning_batches(_events(spark, data_dir))


def sectioning_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last scan, count and span of every batch."""
    return sectioning.sectioning_batch_summary(_events(spark, data_dir))


def sectioning_median_time_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower-median time per item of every batching technician."""
    return sectioning.sectioning_median_time_per_item(_events(spark, data_dir))


def approx_sectioning_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time per item from an approximate median."""
    return sectioning.sectioning_median_time_per_item(_events(spark, data_dir), approximate=True)


def sectioning_batch_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred start and finish of every batch."""
    return sectioning.sectioning_batch_bounds(_events(spark, data_dir))


def sectioning_quick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts of fast technicians' scans."""
    return sectioning.sectioning_quick(_events(spark, data_dir))


def sectioning_open_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sectioning events of open-start technicians."""
    return sectioning.sectioning_open_start(_events(spark, data_dir))


def sectioning_open_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sectioning events of closed technicians."""
    return sectioning.sectioning_open_end(_events(spark, data_dir))


# --- activities 70-85 ---------------------------------------------------------------


def automatic_staining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic staining start and finish per row."""
    return rows.automatic_staining(_events(spark, data_dir))


def manual_staining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manual staining finish per row."""
    return rows.manual_staining(_events(spark, data_dir))


def ihc_staining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Immunohistochemistry staining events per row."""
    return rows.ihc_staining(_events(spark, data_dir))


def scanning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slide scanning start and finish per row."""
    return rows.scanning(_events(spark, data_dir))


def stain_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from first staining start to scanning finish per slide, with percentiles per stain line."""
    return slides.stain_turnaround(_events(spark, data_dir))


def case_dispatch_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipients of each case with first dispatch and order."""
    return dispatch.case_dispatch_recipients(_events(spark, data_dir))


def case_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-assignment instant per case."""
    return dispatch.case_assignment(_events(spark, data_dir))


def case_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassignment instants, each emitted twice."""
    return dispatch.case_reassignment(_events(spark, data_dir))


def dispatch_reassignment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of dispatched cases that went to several pathologists."""
    return dispatch.dispatch_reassignment_rate(_events(spark, data_dir))


# --- whole log ------------------------------------------------------------------------


def _stored_logs(spark: SparkSession, data_dir: str) -> TableVersions:
    """Versions of the event log made from the audit files as they are now."""
    source = files_id(spark, table_path(data_dir, "lis_events"), table_path(data_dir, "lis_access"))
    return TableVersions(spark, f"{shared_dir(spark)}/event_logs/{source.replace(':', '_')}")


def translate_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete event log with default options, written as Parquet and read back."""
    events, access = read_tables(spark, data_dir)
    logs = _stored_logs(spark, data_dir)
    path = write_log(tr.translate_all(events, access), logs.new_folder())
    logs.commit(path, {})
    return read_source(spark, path, S.EVENT_LOG)


def stored_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log as last stored; translated first if the audit files have changed since."""
    current = _stored_logs(spark, data_dir).current()
    return read_source(spark, current["folder"], S.EVENT_LOG) if current else translate_event_log(spark, data_dir)


def translate_event_log_case_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log with the case id as token id on every row."""
    events, access = read_tables(spark, data_dir)
    return tr.translate_all(events, access, token_ids="case")


def head_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty events in time order (a top-k over the stored log)."""
    return tr.head_log(stored_event_log(spark, data_dir), 20)


def case_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events of the case with the largest id, in time order, without translating the other cases."""
    events, access = read_tables(spark, data_dir)
    return tr.order_log(tr.translate_case(events, access, tr.largest_case(events)))


def translate_event_log_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log with the three corrected readings, written as Parquet and read back."""
    events, access = read_tables(spark, data_dir)
    path = write_log(tr.translate_all(events, access, clean=True), new_output_dir(spark, "translate_event_log_clean"))
    return read_source(spark, path, S.EVENT_LOG)


def accessioning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity 20 written as a Parquet log part and read back."""
    events, access = read_tables(spark, data_dir)
    path = write_log(acc.accessioning_log(events, access), new_output_dir(spark, "accessioning_log"))
    return read_source(spark, path, S.EVENT_LOG)


def sort_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log sorted for export, written ordered across files, read back in that order."""
    log = stored_event_log(spark, data_dir)
    order = tr.export_order()
    path = write_sorted(log, new_output_dir(spark, "sorted_event_log"), order)
    return read_source(spark, path, S.EVENT_LOG).orderBy(*order)


def write_event_log_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log written partitioned by activity and UTC date, read back with ``event_date``."""
    path = write_partitioned_log(stored_event_log(spark, data_dir), new_output_dir(spark, "event_log_by_date"))
    schema = T.StructType([*S.EVENT_LOG.fields, T.StructField("event_date", T.DateType())])
    return read_source(spark, path, schema).select(*S.LOG_COLUMNS, "event_date")


# --- process mining ---------------------------------------------------------------------


def activity_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rows without time and cases per activity and event type."""
    return mining.activity_event_counts(stored_event_log(spark, data_dir))


def case_throughput_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last event, elapsed hours and events per case."""
    return mining.case_throughput_times(stored_event_log(spark, data_dir))


def activity_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start-to-finish seconds per activity and token."""
    return mining.activity_durations(stored_event_log(spark, data_dir))


def directly_follows_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The directly-follows graph of activity steps."""
    return mining.directly_follows_counts(stored_event_log(spark, data_dir))


def trace_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per trace variant."""
    return mining.trace_variants(stored_event_log(spark, data_dir))


def handover_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handovers of work between users within cases."""
    return mining.handover_counts(stored_event_log(spark, data_dir))


def lab_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and cases per laboratory and month."""
    return mining.lab_monthly_volume(stored_event_log(spark, data_dir))


def case_turnaround_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate throughput percentiles per registration month."""
    return mining.case_turnaround_percentiles(stored_event_log(spark, data_dir))


def open_case_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered but undispatched cases at the end of each day."""
    return mining.open_case_backlog(stored_event_log(spark, data_dir))


def activity_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps reachable from each step over directly-follows edges, with fewest hops."""
    edges = directly_follows_counts(spark, data_dir)
    r = graph.reachability(edges, ["from_name", "from_type"], ["to_name", "to_type"])
    return r.select("from_name", "from_type", "to_name", "to_type", "hops")


def handover_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams of users connected through handovers."""
    cc = graph.connected_components(handover_counts(spark, data_dir), "from_user", "to_user")
    return cc.select(F.col("node").alias("username"), "component", "component_size")


def process_order_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases that skipped or reversed the usual order of activities."""
    return mining.process_order_deviations(translate_event_log_clean(spark, data_dir))


def activity_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items waiting for each activity, hour by hour."""
    return mining.activity_queues(translate_event_log_clean(spark, data_dir))


def event_log_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the late delivery changes in the event log: its first stored version against the refreshed one."""
    root = new_output_dir(spark, "refresh_event_log")
    ingest.refresh_after_delivery(spark, data_dir, root)
    return mining.event_log_changes(*ingest.delivered_changes(spark, root))


def export_xes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log written as XES documents; returns the events read back from them."""
    path = write_xes(stored_event_log(spark, data_dir), new_output_dir(spark, "xes"), mining.CASE_ORDER)
    return read_xes(spark, path)


SECRET_VARIABLE = "HISTOLOG_SECRET"


def pseudonymous_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with keys in the place of ids, written as a dataset of its own and read back.

    The secret comes from the environment variable HISTOLOG_SECRET.  Where it is not set, a random one
    serves this run alone, so keys of different exports cannot be linked.
    """
    secret = os.environ.get(SECRET_VARIABLE, "").encode() or secrets.token_bytes(32)
    path = new_output_dir(spark, "pseudonymous_event_log")
    pseudonyms.pseudonymous_log(stored_event_log(spark, data_dir), secret).write.parquet(path)
    return spark.read.parquet(path)


def remaining_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours that remain until dispatch, forecast two days after registration for the last fifth of the cases."""
    return forecast.remaining_time_forecast(_events(spark, data_dir), new_output_dir(spark, "remaining_time"))


# --- raw tables -----------------------------------------------------------------------------


def event_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local and UTC time of every audit row."""
    return audit.event_timestamps(_events(spark, data_dir))


def actor_previous_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each action with the same user's previous action."""
    return audit.actor_previous_action(_events(spark, data_dir))


def actor_gap_to_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each action with the time to the same user's next action."""
    return audit.actor_gap_to_next(_events(spark, data_dir))


def actor_daily_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions and cases per user and local day."""
    return audit.actor_daily_workload(_events(spark, data_dir))


def workstation_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions and users per workstation and local hour."""
    return audit.workstation_hourly_load(_events(spark, data_dir))


def approx_distinct_cases_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cases per local day."""
    return audit.approx_distinct_cases_per_day(_events(spark, data_dir))


def archive_retrieval_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between a case's last archiving and its next retrieval."""
    return audit.archive_retrieval_lag(_events(spark, data_dir))


def duplicate_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows occurring more than once."""
    return audit.duplicate_event_rows(_events(spark, data_dir))


def dedupe_lis_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct audit rows with their number of copies."""
    return audit.dedupe_lis_events(_events(spark, data_dir))


def unmatched_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows that no activity rule selects."""
    return audit.unmatched_event_rows(_events(spark, data_dir))


def dst_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local times skipped or repeated by daylight-saving changes."""
    events, access = read_tables(spark, data_dir)
    return audit.dst_local_times(events, access)


def orphan_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accesses to cases the audit table does not know."""
    raw = read_source(spark, table_path(data_dir, "lis_access"), S.LIS_ACCESS_RAW)
    return audit.orphan_accesses(_events(spark, data_dir), raw)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sent share and delay of a late delivery per delivery day."""
    late = read_late(spark, table_path(data_dir, "lis_events_late"))
    return audit.late_arrival_report(_events(spark, data_dir), late)


def validate_lis_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw audit rows into a validated and a quarantine table; returns the quarantine."""
    raw = read_source(spark, table_path(data_dir, "lis_events"), S.LIS_EVENTS)
    passing, failing = audit.validate(raw)
    root = new_output_dir(spark, "validate_lis_events")
    passing.write.parquet(f"{root}/validated")
    failing.write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


# --- ingest ---------------------------------------------------------------------------------


def convert_lis_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite both raw tables as hash-partitioned Parquet; returns the access table read back."""
    return ingest.convert_lis_files(spark, data_dir, new_output_dir(spark, "convert_lis_files"))


def merge_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the late delivery into a store of the audit table; returns the merged store."""
    root = new_output_dir(spark, "audit_store")
    return ingest.merge_late_delivery(spark, data_dir, root)


def refresh_event_log_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a stored log up to date after the late delivery, recomputing affected cases and users."""
    return ingest.refresh_after_delivery(spark, data_dir, new_output_dir(spark, "refresh_event_log"))


def nightly_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of one nightly run over the extract and the late delivery, read back as published."""
    events = read_source(spark, table_path(data_dir, "lis_events"), S.LIS_EVENTS)
    late = read_source(spark, table_path(data_dir, "lis_events_late"), S.LIS_EVENTS_LATE)
    access = read_source(spark, table_path(data_dir, "lis_access"), S.LIS_ACCESS_RAW)
    root = new_output_dir(spark, "nightly")
    nightly.run_nightly(spark, [events, late], access, root)
    return nightly.published_log(spark, root)


# --- streaming --------------------------------------------------------------------------------


def streaming_row_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level activities translated continuously from the audit file stream."""
    return streams.streaming_row_activities(spark, data_dir, new_output_dir(spark, "streaming_row_activities"))


def streaming_case_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """A continuously updated progress record per case."""
    return streams.streaming_case_progress(spark, data_dir, new_output_dir(spark, "streaming_case_progress"))


def streaming_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per hour and category, counted continuously with late rows."""
    return streams.streaming_hourly_counts(spark, data_dir, new_output_dir(spark, "streaming_hourly_counts"))


def streaming_actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' work sessions, kept current as rows stream in."""
    return streams.streaming_actor_sessions(spark, data_dir, new_output_dir(spark, "streaming_actor_sessions"))


def streaming_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bulk extract and the late delivery streamed with each distinct row passed on once."""
    return streams.streaming_dedupe_events(spark, data_dir, new_output_dir(spark, "streaming_dedupe_events"))


def streaming_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete event log, revised as audit rows stream in."""
    return streams.streaming_event_log(spark, data_dir, new_output_dir(spark, "streaming_event_log"))


def case_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle time between consecutive activities of each case."""
    return mining.case_waiting_times(stored_event_log(spark, data_dir))


def technician_weekly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sectioning output per technician."""
    return sectioning.technician_weekly_throughput(_events(spark, data_dir))
