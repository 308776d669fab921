"""Test the drum and fact tables against a plain Python reference implementation."""

from collections import Counter

from passata.plans import facts as jobs
from passata.sources.warehouse import Warehouse
from tests.brute_force import loads, payloads, pivots
from tests.brute_force import values as v
from tests.support import assert_rows_equal, collect_rows

AMOUNT_COLUMNS = (
    "fruit_processed",
    "paste_produced",
    "broken_bins",
    "downtime_minutes",
)


def staged_drums(data):
    return list(
        pivots.drums(
            pivots.filter_by_process_area(data, "staged_submissions", "DrumFill"),
            data["staged_responses"],
        )
    )


def test_drum_header_pivot(spark, data):
    responses_by_key = v.groups(data["staged_responses"], "submission_id", "form_id")
    expected = [
        {
            **header,
            **pivots.pivot_shift_fields(
                responses_by_key[header["submission_id"], header["form_id"]]
            ),
        }
        for header in pivots.filter_by_process_area(
            data, "staged_submissions", "DrumFill"
        )
    ]
    assert_rows_equal(jobs.drum_header_pivot(spark, data.folder), expected)


def test_drum_group_pivot(spark, data):
    assert_rows_equal(jobs.drum_group_pivot(spark, data.folder), staged_drums(data))


def test_drum_table_build(spark, data, output):
    expected = loads.upsert(
        data["staged_drums"], staged_drums(data), "submission_id", "multi_key"
    )
    for rows in (expected, loads.expected_rerun_result(expected)):
        assert_rows_equal(jobs.drum_table_build(spark, data.folder, output), rows)


def test_drum_table_build_for_one_form(spark, small):
    all_drums = staged_drums(small)
    form_id = all_drums[0]["form_id"]
    form_drums = [drum for drum in all_drums if drum["form_id"] == form_id]
    expected = loads.upsert(
        small["staged_drums"], form_drums, "submission_id", "multi_key"
    )
    assert_rows_equal(
        jobs.drum_table_build(spark, small.folder, form_ids=[form_id]), expected
    )


def test_landed_drum_rows(spark, data):
    form_ids = loads.forms(data, process_area="DrumFill")
    details = [
        detail
        for detail in payloads.get_valid_details(data)
        if detail["form_id"] in form_ids
    ]
    assert_rows_equal(
        jobs.landed_drum_rows(spark, data.folder),
        pivots.drums(details, payloads.parse_responses_strict(details)),
    )


def test_intake_fact_load(spark, data, output):
    merged = loads.upsert(
        data["intake_facts"], pivots.intake_facts(data), "submission_id"
    )
    assert_rows_equal(
        jobs.intake_fact_load(spark, data.folder, output), loads.changes(merged)
    )
    assert_rows_equal(
        Warehouse(spark, data.folder, output).read("intake_facts"), merged
    )


def test_shift_report_totals(spark, data):
    expected = [
        {
            "report_date": day,
            "shift_reports": len(rows),
            **{name: sum(row[name] for row in rows) for name in AMOUNT_COLUMNS},
        }
        for day, rows in v.groups(pivots.shift_reports(data), "report_date").items()
        if day
    ]
    assert_rows_equal(jobs.shift_report_totals(spark, data.folder), expected)


def test_stage_to_fact_refresh(spark, data, output):
    reports = {report["submission_id"]: report for report in pivots.shift_reports(data)}
    shift_defaults = {
        **dict.fromkeys(("report_date", "start_time", "end_time")),
        **dict.fromkeys(AMOUNT_COLUMNS, 0),
    }
    shift_facts = [
        {**header, **reports.get(header["submission_id"], shift_defaults)}
        for header in pivots.filter_by_process_area(
            data, "staged_submissions", "ShiftReport"
        )
    ]
    mapped_form_id_sets = (
        loads.forms(data, process_area=area)
        for area in ("Intake", "DrumFill", "ShiftReport")
    )
    unmapped_form_ids = loads.forms(data).difference(*mapped_form_id_sets)
    responses_by_submission = v.groups(data["staged_responses"], "submission_id")
    field_facts = [
        {**header, "multi_key": key, "label": label, "value_text": text}
        for header in data["staged_submissions"]
        if header["form_id"] in unmapped_form_ids
        for (key, label), text in pivots.get_latest_answers(
            responses_by_submission[header["submission_id"]]
        ).items()
    ]
    expected_by_table = {
        "intake_facts": pivots.intake_facts(data),
        "staged_drums": staged_drums(data),
        "shift_facts": shift_facts,
        "field_facts": field_facts,
    }

    summary = collect_rows(jobs.stage_to_fact_refresh(spark, data.folder, output))
    upsert_counts = {
        (row["fact_table"], row["form_id"]): row["rows_inserted"] + row["rows_updated"]
        for row in summary
    }
    assert upsert_counts == Counter(
        (table, row["form_id"])
        for table, rows in expected_by_table.items()
        for row in rows
    )
    warehouse = Warehouse(spark, data.folder, output)
    assert_rows_equal(
        warehouse.read("shift_facts").select("submission_id", *shift_defaults),
        shift_facts,
    )
    assert_rows_equal(
        warehouse.read("field_facts").select(
            "submission_id", "multi_key", "label", "value_text"
        ),
        field_facts,
    )
    rerun_summary = collect_rows(jobs.stage_to_fact_refresh(spark, data.folder, output))
    assert {
        (row["fact_table"], row["form_id"]): row["rows_updated"]
        for row in rerun_summary
    } == upsert_counts
    assert not any(row["rows_inserted"] for row in rerun_summary)


def test_downtime_by_reason(spark, data):
    responses_by_submission = v.groups(
        pivots.filter_by_process_area(data, "staged_responses", "ShiftReport"),
        "submission_id",
    )
    stops = []
    for report in pivots.shift_reports(data):
        answers = pivots.get_latest_answers(
            responses_by_submission[report["submission_id"]]
        )
        for (key, label), text in answers.items():
            minutes = v.decimal(v.remove_commas(text)) or 0
            if report["report_date"] and label == "Downtime Minutes" and minutes > 0:
                reason = v.trim(answers.get((key, "Stop Reason"))).lower() or "unknown"
                stops.append(
                    {
                        "month": report["report_date"].replace(day=1),
                        "reason": reason,
                        "minutes": minutes,
                    }
                )
    monthly_totals = {
        month: sum(stop["minutes"] for stop in rows)
        for month, rows in v.groups(stops, "month").items()
    }
    stop_durations = {
        key: [stop["minutes"] for stop in rows]
        for key, rows in v.groups(stops, "month", "reason").items()
    }
    expected = [
        {
            "report_month": month,
            "stop_reason": reason,
            "stops": len(minutes),
            "downtime_minutes": sum(minutes),
            "longest_stop_minutes": max(minutes),
            "share": sum(minutes) / monthly_totals[month],
        }
        for (month, reason), minutes in stop_durations.items()
    ]
    assert_rows_equal(jobs.downtime_by_reason(spark, data.folder), expected)
