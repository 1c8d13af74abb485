"""Every job with an exact specification, compared with DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from compare import diff, duck_connection
from examflow.plans import answers, booklets, feed, landing, municipality, names, payments, publishing, registrations, reports

CASES = [
    (reports.essay_total_mismatches, reports.ESSAY_TOTAL_MISMATCHES_SQL),
    (reports.municipality_name_variants, reports.MUNICIPALITY_NAME_VARIANTS_SQL),
    (municipality.parquet_scan, municipality.PARQUET_SCAN_SQL),
    (municipality.parquet_overwrite, municipality.PARQUET_OVERWRITE_SQL),
    (municipality.filter_equals, municipality.FILTER_EQUALS_SQL),
    (municipality.grouped_count, municipality.GROUPED_COUNT_SQL),
    (municipality.grouped_mean, municipality.GROUPED_MEAN_SQL),
    (municipality.inner_join_using, municipality.INNER_JOIN_USING_SQL),
    (municipality.multiway_join, municipality.MEAN_SCORES_SQL),
    (municipality.project_and_derive, municipality.PROJECT_AND_DERIVE_SQL),
    (municipality.string_slice_concat, municipality.STRING_SLICE_CONCAT_SQL),
    (municipality.mask_registration_extract, municipality.MASK_REGISTRATION_EXTRACT_SQL),
    (municipality.sex_counts_by_municipality, municipality.SEX_COUNTS_SQL),
    (municipality.mean_scores_by_municipality, municipality.MEAN_SCORES_SQL),
    (municipality.municipality_summary, municipality.MUNICIPALITY_SUMMARY_SQL),
    (municipality.state_summary, municipality.STATE_SUMMARY_SQL),
    (municipality.summary_by_state_and_name, municipality.SUMMARY_BY_STATE_AND_NAME_SQL),
    (municipality.summary_by_municipality_code, municipality.SUMMARY_BY_MUNICIPALITY_CODE_SQL),
    (municipality.serving_top_municipalities, municipality.SERVING_TOP_MUNICIPALITIES_SQL),
    (reports.attendance_by_municipality, reports.ATTENDANCE_BY_MUNICIPALITY_SQL),
    (reports.essay_scores_by_state, reports.ESSAY_SCORES_BY_STATE_SQL),
    (reports.scores_by_income_band, reports.SCORES_BY_INCOME_BAND_SQL),
    (reports.scores_by_school_type, reports.SCORES_BY_SCHOOL_TYPE_SQL),
    (reports.sex_gap_by_state, reports.SEX_GAP_BY_STATE_SQL),
    (reports.race_counts_by_municipality, reports.RACE_COUNTS_BY_MUNICIPALITY_SQL),
    (reports.age_band_shares_by_state, reports.AGE_BAND_SHARES_BY_STATE_SQL),
    (reports.exam_outside_school_municipality, reports.EXAM_OUTSIDE_SCHOOL_MUNICIPALITY_SQL),
    (reports.trainee_comparison_by_state, reports.TRAINEE_COMPARISON_BY_STATE_SQL),
    (reports.municipalities_without_candidates, reports.MUNICIPALITIES_WITHOUT_CANDIDATES_SQL),
    (reports.rank_municipalities_in_state, reports.RANK_MUNICIPALITIES_IN_STATE_SQL),
    (reports.region_summary, reports.REGION_SUMMARY_SQL),
    (reports.unknown_municipality_codes, reports.UNKNOWN_MUNICIPALITY_CODES_SQL),
    (reports.homonym_municipalities, reports.HOMONYM_MUNICIPALITIES_SQL),
    (reports.score_histogram, reports.SCORE_HISTOGRAM_SQL),
    (reports.median_scores_by_municipality, reports.MEDIAN_SCORES_BY_MUNICIPALITY_SQL),
    (reports.percentile_rank_in_state, reports.PERCENTILE_RANK_IN_STATE_SQL),
    (reports.top_candidates_per_state, reports.TOP_CANDIDATES_PER_STATE_SQL),
    (reports.rollup_state_municipality, reports.ROLLUP_STATE_MUNICIPALITY_SQL),
    (reports.cube_sex_school_income, reports.CUBE_SEX_SCHOOL_INCOME_SQL),
    (reports.masked_id_collisions, reports.MASKED_ID_COLLISIONS_SQL),
    (reports.column_null_profile, reports.COLUMN_NULL_PROFILE_SQL),
    (reports.partitioned_write_by_state, reports.PARTITIONED_WRITE_BY_STATE_SQL),
    (landing.encoding_damage_report, landing.ENCODING_DAMAGE_REPORT_SQL),
    (landing.conflicting_redeliveries, landing.CONFLICTING_REDELIVERIES_SQL),
    (answers.score_answer_sheets, answers.SCORE_ANSWER_SHEETS_SQL),
    (answers.item_difficulty, answers.ITEM_DIFFICULTY_SQL),
    (answers.identical_answer_sheets, answers.IDENTICAL_ANSWER_SHEETS_SQL),
    (answers.mark_quality_by_state, answers.MARK_QUALITY_BY_STATE_SQL),
    (answers.booklet_score_comparison, answers.BOOKLET_SCORE_COMPARISON_SQL),
    (answers.item_bias_by_sex, answers.ITEM_BIAS_BY_SEX_SQL),
    (names.municipality_name_repair, names.MUNICIPALITY_NAME_REPAIR_SQL),
    (names.summary_by_code_with_quality, names.SUMMARY_BY_CODE_WITH_QUALITY_SQL),
    (publishing.csv_export_reload, publishing.CSV_EXPORT_RELOAD_SQL),
    (publishing.k_anonymous_release, publishing.K_ANONYMOUS_RELEASE_SQL),
    (feed.daily_seat_demand, feed.DAILY_SEAT_DEMAND_SQL),
    (feed.stream_event_dedupe, feed.STREAM_EVENT_DEDUPE_SQL),
    (feed.stream_registrations_hourly, feed.STREAM_REGISTRATIONS_HOURLY_SQL),
    (feed.stream_latest_registration_state, feed.STREAM_LATEST_REGISTRATION_STATE_SQL),
    (feed.stream_late_event_report, feed.STREAM_LATE_EVENT_REPORT_SQL),
    (feed.stream_activity_sessions, feed.STREAM_ACTIVITY_SESSIONS_SQL),
    (feed.stream_daily_event_types, feed.STREAM_DAILY_EVENT_TYPES_SQL),
    (feed.stream_accommodation_requests, feed.STREAM_ACCOMMODATION_REQUESTS_SQL),
    (feed.stream_orphan_events, feed.STREAM_ORPHAN_EVENTS_SQL),
    (payments.stream_unpaid_registrations, payments.STREAM_UNPAID_REGISTRATIONS_SQL),
    (payments.stream_time_to_payment, payments.STREAM_TIME_TO_PAYMENT_SQL),
    (payments.payments_by_site_in_force, payments.PAYMENTS_BY_SITE_IN_FORCE_SQL),
    (payments.peak_sessions_by_channel, payments.PEAK_SESSIONS_BY_CHANNEL_SQL),
    (booklets.equated_booklet_scores, booklets.EQUATED_BOOKLET_SCORES_SQL),
    (registrations.registration_to_exam_funnel, registrations.REGISTRATION_TO_EXAM_FUNNEL_SQL),
    (registrations.reliable_municipality_means, registrations.RELIABLE_MUNICIPALITY_MEANS_SQL),
]


@pytest.fixture(scope="module")
def connections(sf001, odd):
    return {"sf0.01": (sf001, duck_connection(sf001)), "odd": (odd, duck_connection(odd))}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_oracle(spark, connections, dataset, job, sql):
    data_dir, con = connections[dataset]
    assert diff(job(spark, data_dir), con, sql) is None
