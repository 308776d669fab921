"""Tests for jobs with a SQL definition, using a small synthetic dataset and hand-computed expected results."""

from datetime import date

import pytest

from passata.definitions import get_sql_definitions
from passata.jobs import discover_jobs
from tests.support import Dataset, assert_rows_equal, utc

SUNDAY = date(2026, 3, 8)
MONDAY = date(2026, 3, 9)
MARCH = date(2026, 3, 1)


def at_hour(hour):
    return utc(2026, 3, 9, hour)


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


TABLES = {
    "form_registry": rows(
        "form_id etl_process_name is_active",
        *[
            (1, "intake", True),
            (1, "intake", True),
            (1, "lab", True),
            (2, "drums", None),
            (3, None, True),
        ],
    ),
    "process_control": rows(
        "process_name last_created_after_utc updated_at_utc",
        ("intake", at_hour(7), at_hour(8)),
    ),
    "staged_submissions": rows(
        "submission_id form_id created_at_utc",
        (10, 1, at_hour(3)),
        (20, 2, at_hour(5)),
        (30, None, at_hour(9)),
    ),
    "staged_responses": rows(
        "response_id submission_id form_id label multi_key value_text loaded_at_utc",
        (1, 10, 1, "Brix", "10", "old", at_hour(1)),
        (1, 10, 1, " Brix\t", "9", "new", at_hour(2)),
        (2, 10, 2, None, None, "stray", None),
        (3, 40, 1, "Brix", None, "orphan", None),
    ),
    "staged_drums": rows(
        "submission_id start_date shift_time content_weight gross_weight lid_seal_status",
        (20, MONDAY, "Day", 100.0, 110.0, " BAD"),
        (20, MONDAY, "day ", None, None, "Good"),
        (21, None, "Day", 999.0, 999.0, "Bad"),
    ),
    "intake_facts": rows(
        "submission_id intake_date grower_name weighbridge_net_weight_kg rotten_damaged_weight_kg "
        "rotten_damaged_pct good_quality_brix usd_total_value",
        (1, SUNDAY, "Ana", 1000.0, 100.0, 10.0, 12.0, 90.0),
        (2, MONDAY, " ana", 250.0, None, 9.9, 11.0, 25.0),
        (3, MONDAY, "Bo", None, 50.0, None, 13.0, None),
        (4, None, "Bo", 0.0, 0.0, None, None, 1.0),
    ),
    "report_rows": rows(
        "report_id row_no section_name metric",
        *[
            (1, 5, "Losses", "Rot"),
            (1, 1, "Intake", "Loads"),
            (1, 2, " ", None),
            (1, 3, None, "Net"),
        ],
        (1, 4, "Intake", "Brix"),
    ),
    "run_events": rows(
        "event_id run_id process_name event_at_utc status submissions_inserted error_message",
        (1, 1, "intake", at_hour(1), "RUNNING", None, None),
        (2, 2, "intake", at_hour(2), "RUNNING", None, None),
        (3, 2, "intake", at_hour(3), "FAILED", 0, "first end"),
        (4, 2, "intake", at_hour(3), "SUCCESS", 7, ""),
    ),
}

SUNDAY_METRICS = (1, 1000, 90, 12, 90, 0, 0, 0, 100)
MONDAY_METRICS = (2, 250, 25, 12, 80, 2, 100, 0.4, 50)
COMBINED_METRICS = (3, 1250, 115, 12, 88, 2, 100, 0.08, 150)

EXPECTED = {
    "active_form_submissions": [
        (process, 10, 1, None, None, at_hour(3), None, None)
        for process in ("intake", "lab")
    ],
    "drum_shift_production": [(MONDAY, "day", 2, 1, 100, 110, 100, 1, 1)],
    "form_high_water_marks": [
        (1, 1, at_hour(3), utc(2026, 3, 8, 3), at_hour(9)),
        (2, 1, at_hour(5), utc(2026, 3, 8, 5), at_hour(9)),
        (3, 0, None, None, at_hour(9)),
    ],
    "grower_quality_scorecard": [
        (MARCH, "ana", 2, 1250, 115, 92, 11.5, 2, 1),
        (MARCH, "bo", 1, 0, 0, None, 13, 1, 2),
    ],
    "intake_acceptable_weights": [
        (1, SUNDAY, 1000, 100, 900, 90),
        (2, MONDAY, 250, None, 250, 100),
        (3, MONDAY, None, 50, -50, None),
        (4, None, 0, 0, 0, None),
    ],
    "intake_daily_summary": [
        (SUNDAY, 1, 1000, 90, None, 12, None),
        (MONDAY, 2, 250, 25, None, 12, None),
    ],
    "intake_exception_counts": [(SUNDAY, 1, 0, 0, 0), (MONDAY, 0, 1, 1, 1)],
    "intake_quality_breakdown": [
        (SUNDAY, 900, 100, 1000, 90, 10, 90),
        (MONDAY, 200, 50, 250, 80, 20, 25),
    ],
    "kpi_daily_history": [
        (SUNDAY, "Day", SUNDAY, *SUNDAY_METRICS),
        (SUNDAY, "WTD", date(2026, 3, 2), *SUNDAY_METRICS),
        (SUNDAY, "MTD", MARCH, *SUNDAY_METRICS),
        (SUNDAY, "YTD", date(2026, 1, 1), *SUNDAY_METRICS),
        (MONDAY, "Day", MONDAY, *MONDAY_METRICS),
        (MONDAY, "WTD", MONDAY, *MONDAY_METRICS),
        (MONDAY, "MTD", MARCH, *COMBINED_METRICS),
        (MONDAY, "YTD", date(2026, 1, 1), *COMBINED_METRICS),
    ],
    "label_frequency": [(1, "Brix", 3, 2, 2), (2, "", 1, 0, 1)],
    "latest_response_dedupe": [
        (1, 10, at_hour(2), None, "new", 1, " Brix\t", "9", 2),
        (2, 10, None, None, "stray", 2, None, None, 1),
        (3, 40, None, None, "orphan", 1, "Brix", None, 1),
    ],
    "load_start_times": [
        ("intake", False, at_hour(7), "2026-03-09T01:00:00Z", 1),
        ("lab", True, None, "2025-01-01T00:00:00Z", 1),
    ],
    "process_run_health": [("intake", MARCH, 2, 1, 0, 1, 3600, 7, 0, 0, 0)],
    "repeat_group_profile": [(10, 3, 1, 2, 2, ["9", "10"]), (40, 1, 1, 0, 0, [])],
    "report_section_layout": [
        (1, 1, "heading", "Intake", 1),
        (1, 2, "metric", "Loads", 1),
        (1, 3, "metric", "Net", 3),
        (1, 4, "metric", "Brix", 4),
        (1, 5, "heading", "Losses", 5),
        (1, 6, "metric", "Rot", 5),
    ],
    "run_log_state": [
        (1, "intake", at_hour(1), None, "RUNNING", *[None] * 8),
        (
            2,
            "intake",
            at_hour(2),
            at_hour(3),
            "SUCCESS",
            None,
            None,
            None,
            7,
            *[None] * 4,
        ),
    ],
    "staging_integrity_audit": [
        (10, "other_form", 1, 3, 1),
        (10, "repeated_response", 1, 3, 1),
        (20, "no_responses", 2, 0, 0),
        (30, "no_responses", None, 0, 0),
        (30, "null_form", None, 0, 0),
        (40, "no_header", None, 1, 1),
    ],
    "stream_daily_intake_totals": [
        (SUNDAY, 1, 1000, 100, 90, 12, 1),
        (MONDAY, 2, 250, 50, 25, 12, 2),
    ],
    "stream_open_runs": [(1, "intake", at_hour(1), True)],
}


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    return Dataset(tmp_path_factory.mktemp("worked")).land(**TABLES)


@pytest.mark.parametrize("name", get_sql_definitions())
def test_worked_example(spark, worked, name):
    result = discover_jobs()[name](spark, worked.folder)
    assert_rows_equal(result, rows(" ".join(result.columns), *EXPECTED[name]))
