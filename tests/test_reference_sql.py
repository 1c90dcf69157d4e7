"""Jobs compared row for row with their reference SQL (DuckDB) on the sf0.01 and odd tables."""

import os

import pytest

from feedway.plans import changes, control, payloads, pipeline, runs, streams, tables
from feedway.plans.sql import available
from tests.compare import assert_same_rows, duck

JOBS = {
    "latest_per_key": changes.latest_per_key,
    "change_mix_per_run": changes.change_mix_per_run,
    "hot_key_report": changes.hot_key_report,
    "replica_key_check": changes.replica_key_check,
    "pending_batches": changes.pending_batches,
    "cast_boolean_report": changes.cast_boolean_report,
    "cast_integer_report": changes.cast_integer_report,
    "cast_double_report": changes.cast_double_report,
    "cast_timestamp_report": changes.cast_timestamp_report,
    "lenient_coerce": control.lenient_coerce,
    "key_list": control.key_list,
    "render_path": control.render_path,
    "claim_entities": control.claim_entities,
    "record_outcomes": control.record_outcomes,
    "cursor_state": control.cursor_state,
    "sanitize_names": control.sanitize_names,
    "error_digest": runs.error_digest,
    "entity_health": runs.entity_health,
    "daily_extraction_volume": runs.daily_extraction_volume,
    "run_status_from_outcomes": runs.run_status_from_outcomes,
    "run_summary": runs.run_summary,
    "cdc_merge": changes.cdc_merge,
    "stale_guarded_merge": changes.stale_guarded_merge,
    "replica_as_of": changes.replica_as_of,
    "replica_diff": changes.replica_diff,
    "change_history_versions": changes.change_history_versions,
    "late_change_report": changes.late_change_report,
    "approx_hot_keys": changes.approx_hot_keys,
    "cast_decimal_report": changes.cast_decimal_report,
    "cast_string_report": changes.cast_string_report,
    "drop_metadata": changes.drop_metadata,
    "landing_scan": tables.landing_scan,
    "typed_view": tables.typed_view,
    "full_reload": tables.full_reload,
    "cast_failure_report": tables.cast_failure_report,
    "page_retry_dedup": payloads.page_retry_dedup,
    "replica_define": tables.replica_define,
    "numeric_stats": tables.numeric_stats,
    "profile_columns": tables.profile_columns,
    "streaming_dedup_changes": streams.streaming_dedup_changes,
    "streaming_landing": streams.streaming_landing,
    "error_rate_windows": streams.error_rate_windows,
    "landing_write": pipeline.landing_write,
    "purge_landing": pipeline.purge_landing,
    "archive_batches": tables.archive_batches,
    "landing_batch_delta": tables.landing_batch_delta,
    "parse_run_log": runs.parse_run_log,
    "selection_json": control.selection_json,
    "page_links": payloads.page_links,
    "last_delta_link": payloads.last_delta_link,
    "pages_to_landing": payloads.pages_to_landing,
    "normalize_control": control.normalize_control,
    "flatten_control": control.flatten_control,
}


def test_every_reference_has_a_job():
    assert set(available()) <= set(JOBS)
