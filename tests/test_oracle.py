"""Every batch job compared with a brute-force DuckDB statement of its result,
on the smallest stored tables and on the copy with nulls, repeated rows and
repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest
from compare import assert_same_rows, with_json

from tagroll.plans import oracle, replay_jobs, reports, step_jobs, wire_jobs

TABLES = ("telemetry", "heartbeats", "telemetry_wire", "heartbeat_wire", "resolutions")

CASES = {
    "downsample_replay": (replay_jobs.downsample_replay, oracle.DOWNSAMPLE_REPLAY_SQL),
    "multi_resolution_replay": (replay_jobs.multi_resolution_replay, oracle.MULTI_RESOLUTION_REPLAY_SQL),
    "route_by_resolution": (replay_jobs.route_by_resolution, oracle.ROUTE_BY_RESOLUTION_SQL),
    "backfill_with_open_windows": (replay_jobs.backfill_with_open_windows, oracle.BACKFILL_WITH_OPEN_WINDOWS_SQL),
    "downsample_event_time_replay": (replay_jobs.downsample_event_time_replay,
                                     oracle.DOWNSAMPLE_EVENT_TIME_REPLAY_SQL),
    "downsample_device_heartbeat": (replay_jobs.downsample_device_heartbeat,
                                    oracle.DOWNSAMPLE_DEVICE_HEARTBEAT_SQL),
    "encode_records": (replay_jobs.encode_records, oracle.ENCODE_RECORDS_SQL),
    "write_results_idempotent": (replay_jobs.write_results_idempotent, oracle.WRITE_RESULTS_IDEMPOTENT_SQL),
    "upsert_rollup_table": (replay_jobs.upsert_rollup_table, oracle.UPSERT_ROLLUP_TABLE_SQL),
    "window_configurations": (replay_jobs.window_configurations, oracle.WINDOW_CONFIGURATIONS_SQL),
    "dedupe_redelivered": (step_jobs.dedupe_redelivered, oracle.DEDUPE_REDELIVERED_SQL),
    "drop_heartbeats": (step_jobs.drop_heartbeats, oracle.DROP_HEARTBEATS_SQL),
    "passthrough": (step_jobs.passthrough, oracle.PASSTHROUGH_SQL),
    "tumbling_window": (step_jobs.tumbling_window, oracle.TUMBLING_WINDOW_SQL),
    "latest_per_window": (step_jobs.latest_per_window, oracle.LATEST_PER_WINDOW_SQL),
    "drop_late": (step_jobs.drop_late, oracle.DROP_LATE_SQL),
    "emit_on_close": (step_jobs.emit_on_close, oracle.EMIT_ON_CLOSE_SQL),
    "latest_heartbeat": (step_jobs.latest_heartbeat, oracle.LATEST_HEARTBEAT_SQL),
    "heartbeat_compaction": (step_jobs.heartbeat_compaction, oracle.HEARTBEAT_COMPACTION_SQL),
    "heartbeat_table_as_of": (step_jobs.heartbeat_table_as_of, oracle.HEARTBEAT_TABLE_AS_OF_SQL),
    "heartbeat_is_fresh": (step_jobs.heartbeat_is_fresh, oracle.HEARTBEAT_IS_FRESH_SQL),
    "join_heartbeat": (step_jobs.join_heartbeat, oracle.JOIN_HEARTBEAT_SQL),
    "join_heartbeat_asof": (step_jobs.join_heartbeat_asof, oracle.JOIN_HEARTBEAT_ASOF_SQL),
    "read_telemetry": (wire_jobs.read_telemetry, oracle.READ_TELEMETRY_SQL),
    "read_heartbeats": (wire_jobs.read_heartbeats, oracle.READ_HEARTBEATS_SQL),
    "decode_telemetry": (wire_jobs.decode_telemetry, oracle.DECODE_TELEMETRY_SQL),
    "decode_heartbeats": (wire_jobs.decode_heartbeats, oracle.DECODE_HEARTBEATS_SQL),
    "reject_counts": (wire_jobs.reject_counts, oracle.REJECT_COUNTS_SQL),
    "reading_type_profile": (wire_jobs.reading_type_profile, oracle.READING_TYPE_PROFILE_SQL),
    "key_encoding_variants": (wire_jobs.key_encoding_variants, oracle.KEY_ENCODING_VARIANTS_SQL),
    "downsample_wire_replay": (wire_jobs.downsample_wire_replay, oracle.DOWNSAMPLE_WIRE_REPLAY_SQL),
    "future_heartbeats": (reports.future_heartbeats, oracle.FUTURE_HEARTBEATS_SQL),
    "heartbeat_outages": (reports.heartbeat_outages, oracle.HEARTBEAT_OUTAGES_SQL),
    "orphan_heartbeats": (reports.orphan_heartbeats, oracle.ORPHAN_HEARTBEATS_SQL),
    "tags_without_heartbeat": (reports.tags_without_heartbeat, oracle.TAGS_WITHOUT_HEARTBEAT_SQL),
    "window_heartbeat_state": (reports.window_heartbeat_state, oracle.WINDOW_HEARTBEAT_STATE_SQL),
    "heartbeat_state_counts": (reports.heartbeat_state_counts, oracle.HEARTBEAT_STATE_COUNTS_SQL),
    "site_window_rollup": (reports.site_window_rollup, oracle.SITE_WINDOW_ROLLUP_SQL),
    "last_fresh_value": (reports.last_fresh_value, oracle.LAST_FRESH_VALUE_SQL),
    "tag_freshness_hourly": (reports.tag_freshness_hourly, oracle.TAG_FRESHNESS_HOURLY_SQL),
    "never_fresh_tags": (reports.never_fresh_tags, oracle.NEVER_FRESH_TAGS_SQL),
    "freshness_transitions": (reports.freshness_transitions, oracle.FRESHNESS_TRANSITIONS_SQL),
    "out_of_order_winners": (reports.out_of_order_winners, oracle.OUT_OF_ORDER_WINNERS_SQL),
    "heartbeat_name_near_misses": (reports.heartbeat_name_near_misses, oracle.HEARTBEAT_NAME_NEAR_MISSES_SQL),
    "tag_catalog": (reports.tag_catalog, oracle.TAG_CATALOG_SQL),
    "tag_attribute_changes": (reports.tag_attribute_changes, oracle.TAG_ATTRIBUTE_CHANGES_SQL),
    "missing_windows": (reports.missing_windows, oracle.MISSING_WINDOWS_SQL),
    "ingest_lag_stats": (reports.ingest_lag_stats, oracle.INGEST_LAG_STATS_SQL),
    "top_tags_by_records": (reports.top_tags_by_records, oracle.TOP_TAGS_BY_RECORDS_SQL),
    "producer_retry_duplicates": (reports.producer_retry_duplicates, oracle.PRODUCER_RETRY_DUPLICATES_SQL),
    "late_record_counts": (reports.late_record_counts, oracle.LATE_RECORD_COUNTS_SQL),
    "partition_progress": (reports.partition_progress, oracle.PARTITION_PROGRESS_SQL),
    "clock_step_backs": (reports.clock_step_backs, oracle.CLOCK_STEP_BACKS_SQL),
    "window_close_delays": (reports.window_close_delays, oracle.WINDOW_CLOSE_DELAYS_SQL),
    "open_window_snapshot": (reports.open_window_snapshot, oracle.OPEN_WINDOW_SNAPSHOT_SQL),
    "reading_sentinels": (reports.reading_sentinels, oracle.READING_SENTINELS_SQL),
    "stale_streaks": (reports.stale_streaks, oracle.STALE_STREAKS_SQL),
}

FOLDERS = ("sf0.001", "odd")


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("sub", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, data_dir, sub, name):
    folder = os.path.normpath(os.path.join(data_dir, sub))
    job, sql = CASES[name]
    df = job(spark, folder)
    actual = with_json(df.collect(), df.columns)
    expected = with_json(_duck(folder).execute(sql).fetchall(), df.columns)
    assert_same_rows(actual, expected)
