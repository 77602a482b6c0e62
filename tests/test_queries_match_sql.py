"""Every read-only query over the whole test tables, checked against the SQL
kept beside it in the library, run by DuckDB over the same Parquet files."""

import pytest

from tests.duck import diff
from trackline.plans import log_audits, reports, serving_reports, tracks

CASES = {
    "daily_avg_speed": (tracks.daily_avg_speed, tracks.DAILY_AVG_SPEED_SQL),
    "daily_avg_speed_by_time": (tracks.daily_avg_speed_by_time, tracks.DAILY_AVG_SPEED_BY_TIME_SQL),
    "daily_avg_speed_by_time_deduped": (
        tracks.daily_avg_speed_by_time_deduped,
        tracks.DAILY_AVG_SPEED_BY_TIME_DEDUPED_SQL,
    ),
    "daily_speed_kmh": (tracks.daily_speed_kmh, tracks.DAILY_SPEED_KMH_SQL),
    "segments_by_coordinate": (tracks.segments_by_coordinate, tracks.SEGMENTS_BY_COORDINATE_SQL),
    "segments_by_time": (tracks.segments_by_time, tracks.SEGMENTS_BY_TIME_SQL),
    "dedupe_by_minute": (tracks.dedupe_by_minute, tracks.DEDUPE_BY_MINUTE_SQL),
    "compare_speed_orderings": (tracks.compare_speed_orderings, tracks.COMPARE_SPEED_ORDERINGS_SQL),
    "last_position_by_arrival": (tracks.last_position_by_arrival, tracks.LAST_POSITION_BY_ARRIVAL_SQL),
    "last_position_by_time": (tracks.last_position_by_time, tracks.LAST_POSITION_BY_TIME_SQL),
    "current_positions": (tracks.current_positions, tracks.CURRENT_POSITIONS_SQL),
    "compare_last_position_rules": (tracks.compare_last_position_rules, tracks.COMPARE_LAST_POSITION_RULES_SQL),
    "daily_track_extent": (tracks.daily_track_extent, tracks.DAILY_TRACK_EXTENT_SQL),
    "antimeridian_crossings": (tracks.antimeridian_crossings, tracks.ANTIMERIDIAN_CROSSINGS_SQL),
    "coverage_map": (tracks.coverage_map, tracks.COVERAGE_MAP_SQL),
    "coordinate_range_audit": (log_audits.coordinate_range_audit, log_audits.COORDINATE_RANGE_AUDIT_SQL),
    "misfiled_fixes": (log_audits.misfiled_fixes, log_audits.MISFILED_FIXES_SQL),
    "late_fix_report": (log_audits.late_fix_report, log_audits.LATE_FIX_REPORT_SQL),
    "poll_coverage": (log_audits.poll_coverage, log_audits.POLL_COVERAGE_SQL),
    "poll_gaps": (log_audits.poll_gaps, log_audits.POLL_GAPS_SQL),
    "arrival_delay_quantiles": (log_audits.arrival_delay_quantiles, log_audits.ARRIVAL_DELAY_QUANTILES_SQL),
    "fix_storage_key": (log_audits.fix_storage_key, log_audits.FIX_STORAGE_KEY_SQL),
    "archive_listing": (log_audits.archive_listing, log_audits.ARCHIVE_LISTING_SQL),
    "parse_position_reports": (reports.parse_position_reports, reports.PARSE_POSITION_REPORTS_SQL),
    "report_reject_counts": (reports.report_reject_counts, reports.REPORT_REJECT_COUNTS_SQL),
    "current_speed_summaries": (serving_reports.current_speed_summaries, serving_reports.CURRENT_SPEED_SUMMARIES_SQL),
    "summary_run_audit": (serving_reports.summary_run_audit, serving_reports.SUMMARY_RUN_AUDIT_SQL),
    "missing_summary_days": (serving_reports.missing_summary_days, serving_reports.MISSING_SUMMARY_DAYS_SQL),
    "weekly_speed_trend": (serving_reports.weekly_speed_trend, serving_reports.WEEKLY_SPEED_TREND_SQL),
    "recent_last_positions": (serving_reports.recent_last_positions, serving_reports.RECENT_LAST_POSITIONS_SQL),
    "fleet_daily_speed": (serving_reports.fleet_daily_speed, serving_reports.FLEET_DAILY_SPEED_SQL),
    "speed_rolling_7day": (serving_reports.speed_rolling_7day, serving_reports.SPEED_ROLLING_7DAY_SQL),
    "serving_duplicate_audit": (serving_reports.serving_duplicate_audit, serving_reports.SERVING_DUPLICATE_AUDIT_SQL),
    "reconcile_serving_with_summaries": (
        serving_reports.reconcile_serving_with_summaries,
        serving_reports.RECONCILE_SERVING_WITH_SUMMARIES_SQL,
    ),
    "restated_speed_serving": (serving_reports.restated_speed_serving, serving_reports.RESTATE_SPEED_SERVING_SQL),
    "restated_last_position_serving": (
        serving_reports.restated_last_position_serving,
        serving_reports.RESTATE_LAST_POSITION_SERVING_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, small_dir, small_duck, name):
    query, sql = CASES[name]
    assert diff(query(spark, small_dir), small_duck, sql) == []


@pytest.mark.parametrize("name", ["daily_avg_speed", "daily_avg_speed_by_time_deduped", "poll_gaps", "archive_listing", "daily_track_extent", "coverage_map"])
def test_query_matches_sql_at_larger_scale(spark, mid_dir, mid_duck, name):
    query, sql = CASES[name]
    assert diff(query(spark, mid_dir), mid_duck, sql) == []
