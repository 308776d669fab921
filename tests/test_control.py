"""Test the watermark jobs against a plain Python reference implementation."""

from passata.plans import control as jobs
from passata.sources.warehouse import Warehouse
from tests.brute_force import loads, payloads
from tests.brute_force import values as v
from tests.support import assert_rows_equal, collect_rows


def read_process_control(spark, data, output):
    rows = collect_rows(Warehouse(spark, data.folder, output).read("process_control"))
    return {process: row for process, (row,) in v.groups(rows, "process_name").items()}


def read_watermarks(spark, data, output):
    return {
        process: row["last_created_after_utc"]
        for process, row in read_process_control(spark, data, output).items()
    }


def filter_loadable_sightings(entries, form_ids):
    return [
        row
        for row in entries
        if row["form_id"] in form_ids and row["submission_id"] and row["created_at_utc"]
    ]


def test_load_start_times_only_adds_missing_rows(spark, data, output):
    jobs.load_start_times(spark, data.folder, output)
    control = read_process_control(spark, data, output)
    assert control.keys() >= loads.get_active_process_forms(data).keys()
    assert [
        control.pop(row["process_name"]) for row in data["process_control"]
    ] == data["process_control"]
    assert {
        (row["last_created_after_utc"], row["last_status"]) for row in control.values()
    } == {(None, None)}


def test_watermark_advance(spark, data, output):
    active_forms = loads.get_active_process_forms(data)
    entries = payloads.get_matching_sightings(data)
    latest_details = payloads.get_latest_details(data)
    expected = []
    for process in active_forms.keys() | {
        row["process_name"] for row in data["process_control"]
    }:
        process_entries = [
            row for row in entries if row["form_id"] in active_forms.get(process, ())
        ]
        batch = loads.filter_created_after(process_entries, loads.start(data, process))
        list_max = v.latest(row["created_at_utc"] for row in batch)
        detail_max = v.latest(
            latest_details.get(row["submission_id"], {}).get("created_at_utc")
            for row in batch
        )
        old_watermark = loads.watermark(data, process)
        expected.append(
            {
                "process_name": process,
                "old_watermark": old_watermark,
                "list_max": list_max,
                "detail_max": detail_max,
                "new_watermark": v.latest([list_max, detail_max]) or old_watermark,
                "last_status": "SUCCESS" if process in active_forms else "FAILED",
            }
        )
    assert_rows_equal(jobs.watermark_advance(spark, data.folder, output), expected)
    assert read_watermarks(spark, data, output) == {
        row["process_name"]: row["new_watermark"] for row in expected
    }


def test_late_submission_gaps(spark, data):
    staged_ids = {row["submission_id"] for row in data["staged_submissions"]}
    matching_entries = payloads.get_matching_sightings(data)
    expected = []
    for process, form_ids in loads.get_active_process_forms(data).items():
        start = loads.start(data, process)
        expected += [
            {
                **entries[-1],
                "process_name": process,
                "first_seen_at": entries[0]["fetched_at_utc"],
                "hours_before_start": (
                    start - entries[-1]["created_at_utc"]
                ).total_seconds()
                / 3600,
            }
            for submission_id, entries in v.groups(
                filter_loadable_sightings(matching_entries, form_ids), "submission_id"
            ).items()
            if submission_id not in staged_ids
            and not loads.filter_created_after(entries, start)
        ]
    assert_rows_equal(jobs.late_submission_gaps(spark, data.folder), expected)


def test_daily_catch_up_runs(spark, data, output):
    pages = [
        {**page, "date": page["fetched_at_utc"].date()} for page in payloads.pages(data)
    ]
    expected = []
    for process, form_ids in loads.get_active_process_forms(data).items():
        watermark = loads.watermark(data, process)
        pages_by_date = v.groups(
            (page for page in pages if page["requested_form_id"] in form_ids), "date"
        )
        for run_date, daily_pages in sorted(pages_by_date.items()):
            start = loads.subtract_hours(watermark, 6) or loads.DEFAULT_WATERMARK
            entries = [
                row
                for row in filter_loadable_sightings(
                    payloads.sightings(daily_pages), form_ids
                )
                if row["is_matching"]
            ]
            batch = loads.filter_created_after(entries, start)
            watermark = v.latest(row["created_at_utc"] for row in batch) or watermark
            expected.append(
                {
                    "process_name": process,
                    "run_date": run_date,
                    "created_after": start,
                    "submissions_taken": len(
                        payloads.get_last_sighting_per_submission(batch)
                    ),
                    "submissions_missed": len(
                        payloads.get_last_sighting_per_submission(entries)
                    )
                    - len(payloads.get_last_sighting_per_submission(batch)),
                    "watermark_after": watermark,
                }
            )
    assert_rows_equal(jobs.daily_catch_up_runs(spark, data.folder, output), expected)
    final_watermarks = {run["process_name"]: run["watermark_after"] for run in expected}
    assert read_watermarks(spark, data, output).items() >= final_watermarks.items()


def test_overlap_coverage(spark, data):
    staged_ids = {row["submission_id"] for row in data["staged_submissions"]}
    matching_entries = payloads.get_matching_sightings(data)
    expected = []
    for process, form_ids in loads.get_active_process_forms(data).items():
        entries = filter_loadable_sightings(matching_entries, form_ids)
        for hours in (0, 1, 6, 24, 72, 168) if entries else ():
            batch_ids = payloads.get_last_sighting_per_submission(
                loads.filter_created_after(entries, loads.start(data, process, hours))
            ).keys()
            expected.append(
                {
                    "process_name": process,
                    "overlap_hours": hours,
                    "new_taken": len(batch_ids - staged_ids),
                    "new_missed": len(
                        payloads.get_last_sighting_per_submission(entries).keys()
                        - batch_ids
                        - staged_ids
                    ),
                    "staged_read_again": len(batch_ids & staged_ids),
                }
            )
    assert_rows_equal(jobs.overlap_coverage(spark, data.folder), expected)
