"""Loader tests for initial loads, empty batches, failure recovery and idempotent reruns."""

import json
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from passata.concurrency import run_concurrently
from passata.errors import MissingKeyError, NoActiveFormsError
from passata.operators import paging
from passata.operators.watermarks import DEFAULT_OVERLAP
from passata.plans import drum_loaders, loaders, merge_batch, nightly
from passata.plans.fact_tables import refresh_all_facts
from passata.plans.monitoring import latest_run_status_load
from passata.plans.nightly import daily_factory_run
from passata.sinks.bookkeeping import ProcessControl, RunTracker, recording
from passata.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, collect_rows, utc

INTAKE_FORM, DRUM_FORM = 1, 2
REGISTRY = [
    {
        "form_id": INTAKE_FORM,
        "process_area": "Intake",
        "etl_process_name": "intake_etl",
        "is_active": True,
    },
    {
        "form_id": DRUM_FORM,
        "process_area": "DrumFill",
        "etl_process_name": "drum_fill_etl",
        "is_active": True,
    },
]
WATERMARK_LOADERS = [
    pytest.param(loaders.intake_incremental_load, INTAKE_FORM, id="intake"),
    pytest.param(drum_loaders.drum_fill_incremental_load, DRUM_FORM, id="drum"),
]


def make_submission(submission_id, form_id):
    """Build a submission created in March 2026, using its ID as the day of the month."""
    return {
        "id": submission_id,
        "form_id": form_id,
        "created_at": f"2026-03-{submission_id:02}T00:00:00Z",
    }


def page(listing_id, form_id, entries, page_no=1):
    http_response = {
        "fetched_at_utc": utc(2026, 4, listing_id),
        "http_status": 200,
        "body": json.dumps({"data": entries}),
    }
    return {
        "listing_id": listing_id,
        "page_no": page_no,
        "requested_form_id": form_id,
        **http_response,
    }


def detail(fetch_id, header, weights):
    responses = [
        {"id": response_id, "label": "Net Weight", "value": weight}
        for response_id, weight in weights.items()
    ]
    http_response = {
        "http_status": 200,
        "body": json.dumps({**header, "responses": responses}),
    }
    return {
        "fetch_id": fetch_id,
        "submission_id": header["id"],
        "fetched_at_utc": utc(2026, 4, fetch_id),
        **http_response,
    }


def write_three_submissions(landing, form_id):
    """Write the form registry, a listing page with submissions 1 to 3, and details for submissions 1 and 3."""
    entries = [make_submission(submission_id, form_id) for submission_id in (1, 2, 3)]
    details = [
        detail(1, entries[0], {10: "100", 11: "110"}),
        detail(3, entries[2], {30: "300"}),
    ]
    landing.land(
        form_registry=REGISTRY,
        submission_pages=[page(1, form_id, entries)],
        submission_details=details,
    )


@pytest.fixture
def table(spark, landing, output):
    return lambda name: collect_rows(
        Warehouse(spark, landing.folder, output).read(name)
    )


@pytest.fixture
def control(table):
    return lambda: [
        (row["last_status"], row["last_created_after_utc"])
        for row in table("process_control")
    ]


@pytest.mark.parametrize(("job", "form"), WATERMARK_LOADERS)
def test_rerun_changes_only_load_timestamps(
    spark, landing, output, table, control, job, form
):
    write_three_submissions(landing, form)
    assert job(spark, landing.folder, output).count() == 3
    before = {name: table(name) for name in ("staged_submissions", "staged_responses")}
    assert sorted(row["response_id"] for row in before["staged_responses"]) == [
        10,
        11,
        30,
    ]
    assert all(row["loaded_at_utc"] for rows in before.values() for row in rows)

    rerun_rows = collect_rows(job(spark, landing.folder, output))
    assert [(row["submission_id"], row["merge_action"]) for row in rerun_rows] == [
        (3, "UPDATE")
    ]
    for name, rows in before.items():
        assert_rows_equal(
            Warehouse(spark, landing.folder, output).read(name).drop("loaded_at_utc"),
            rows,
        )
    assert control() == [("SUCCESS", utc(2026, 3, 3))]


@pytest.mark.parametrize(("job", "form"), WATERMARK_LOADERS)
def test_hold_for_retries_loads_late_arriving_detail(
    spark, landing, output, table, control, job, form
):
    write_three_submissions(landing, form)
    first_run_rows = collect_rows(
        job(spark, landing.folder, output, hold_for_retries=True)
    )
    assert control() == [("SUCCESS", utc(2026, 3, 2))]
    assert {row["new_watermark"] for row in first_run_rows} == {utc(2026, 3, 2)}
    landing.land(submission_details=[detail(9, make_submission(2, form), {20: "200"})])
    job(spark, landing.folder, output, hold_for_retries=True)
    assert control() == [("SUCCESS", utc(2026, 3, 3))]
    assert sorted(row["response_id"] for row in table("staged_responses")) == [
        10,
        11,
        20,
        30,
    ]


@pytest.mark.parametrize(("job", "form"), WATERMARK_LOADERS)
def test_empty_batch_preserves_watermark_and_writes_no_data(
    spark, landing, output, control, job, form
):
    write_three_submissions(landing, form)
    previous_state = {
        "last_created_after_utc": utc(2026, 5, 1),
        "updated_at_utc": utc(2999, 1, 1),
    }
    landing.land(
        process_control=[
            {"process_name": REGISTRY[form - 1]["etl_process_name"], **previous_state}
        ]
    )
    assert job(spark, landing.folder, output).count() == 0
    assert control() == [("SUCCESS", utc(2026, 5, 1))]
    assert Warehouse(spark, landing.folder, output).paths("staged_submissions") == []


@pytest.mark.parametrize(
    "job",
    [
        loaders.intake_incremental_load,
        loaders.global_watermark_load,
        loaders.per_form_watermark_load,
    ],
)
def test_loads_late_arriving_page_without_reparsing_old_listings(
    spark, landing, output, table, monkeypatch, job
):
    def make_entries(submission_ids, day):
        return [
            {**make_submission(day, INTAKE_FORM), "id": submission_id}
            for submission_id in submission_ids
        ]

    complete_listing = (1, make_entries([300], 1), 1)
    first_page = (2, make_entries(range(100), 5), 1)
    last_page = (2, make_entries([200, 201], 9), 3)
    pages = [
        page(listing_id, INTAKE_FORM, entries, page_no)
        for listing_id, entries, page_no in (complete_listing, first_page, last_page)
    ]
    landing.land(form_registry=REGISTRY, submission_pages=pages, submission_details=[])
    job(spark, landing.folder, output, post_load=None)
    assert len(table("staged_submissions")) == 101
    (finish_event,) = [
        event for event in table("run_events") if event["status"] == "SUCCESS"
    ]
    assert finish_event["error_message"] == "incomplete listings: 1"
    incomplete_rows = table(f"incomplete_listings/{finish_event['process_name']}")
    assert [tuple(row.values()) for row in incomplete_rows] == [
        (2, INTAKE_FORM, 2, "missing_page", None, 1)
    ]

    parsed_pages = []
    original_parse = paging.delivery_entries
    monkeypatch.setattr(
        paging,
        "delivery_entries",
        lambda pages_df: parsed_pages.extend(pages_df.collect())
        or original_parse(pages_df),
    )
    landing.land(
        submission_pages=[
            page(2, INTAKE_FORM, make_entries(range(100, 200), 7), page_no=2)
        ]
    )
    job(spark, landing.folder, output, post_load=None)
    assert {row.listing_id for row in parsed_pages} == {2}
    assert len(table("staged_submissions")) == 203
    assert table(f"incomplete_listings/{finish_event['process_name']}") == []


def test_two_processes_record_state_concurrently(spark, landing, output, table):
    def init_process(process_name):
        warehouse = Warehouse(spark, landing.folder, output)
        return (
            warehouse,
            RunTracker(warehouse, process_name),
            ProcessControl(warehouse, process_name, DEFAULT_OVERLAP),
        )

    def record_run(warehouse, tracker, process_control):
        with recording(warehouse, tracker, process_control):
            process_control.finish("done", utc(2026, 3, 1))

    first = init_process("first")
    second = init_process("second")
    run_concurrently(spark, lambda: record_run(*first), lambda: record_run(*second))
    assert sorted(
        (row["process_name"], row["last_status"]) for row in table("process_control")
    ) == [
        ("first", "SUCCESS"),
        ("second", "SUCCESS"),
    ]
    assert [
        len({event[name] for event in table("run_events")})
        for name in ("run_id", "event_id")
    ] == [2, 4]


def test_killed_nightly_run_leaves_partial_log(spark, landing, output):
    write_three_submissions(landing, INTAKE_FORM)
    with patch.object(
        nightly, "reload_from_watermark", side_effect=SystemExit
    ), pytest.raises(SystemExit):
        daily_factory_run(spark, landing.folder, output)
    (log_path,) = Path(output, "logs").glob("*.log")
    assert "submissions_inserted=3" in log_path.read_text()
    (status,) = collect_rows(
        latest_run_status_load(
            spark, landing.folder, output, log_dir=str(log_path.parent)
        )
    )
    outcomes = [value for name, value in status.items() if name.endswith("_status")]
    assert (
        outcomes == ["FAILED", "SUCCESS", "FAILED", "NOT RUN", "NOT RUN"]
        and status["run_started_at"]
    )


def test_watermark_is_capped_at_batch_upper_bound(spark, landing, output, control):
    write_three_submissions(landing, DRUM_FORM)
    landing.land(
        submission_details=[
            detail(9, {**make_submission(1, DRUM_FORM), "created_at": "2026-03-30"}, {})
        ]
    )
    drum_loaders.drum_fill_incremental_load(
        spark, landing.folder, output, created_until=datetime(2026, 3, 2)
    )
    assert control() == [("SUCCESS", utc(2026, 3, 2))]


def test_failure_is_logged_and_preserves_watermark(
    spark, landing, output, table, control
):
    def failing_post_load(warehouse, changed_df):
        raise OSError("disk full " * 1000)

    write_three_submissions(landing, INTAKE_FORM)
    with pytest.raises(OSError, match="disk full"):
        loaders.intake_incremental_load(
            spark, landing.folder, output, post_load=failing_post_load
        )
    assert control() == [("FAILED", None)]
    assert len(table("process_control")[0]["last_message"]) == 1000
    start_event, finish_event = sorted(
        table("run_events"), key=lambda event: event["event_id"]
    )
    assert (
        start_event["status"],
        finish_event["status"],
        finish_event["submissions_inserted"],
    ) == ("RUNNING", "FAILED", 3)
    assert len(finish_event["error_message"]) == 4000


def test_drum_headers_and_responses_commit_atomically(
    spark, landing, output, table, control, monkeypatch
):
    def failing_reload(warehouse, valid_df):
        raise OSError("disk full")

    write_three_submissions(landing, DRUM_FORM)
    monkeypatch.setattr(drum_loaders, "reload_responses", failing_reload)
    with pytest.raises(OSError, match="disk full"):
        drum_loaders.drum_fill_incremental_load(spark, landing.folder, output)
    assert (table("staged_submissions"), table("staged_responses"), control()) == (
        [],
        [],
        [("FAILED", None)],
    )


@pytest.mark.parametrize(
    "job", [loaders.global_watermark_load, loaders.per_form_watermark_load]
)
def test_failure_does_not_advance_watermark_past_unloaded_responses(
    spark, landing, output, table, job
):
    write_three_submissions(landing, INTAKE_FORM)
    with patch.object(
        merge_batch, "winning_responses", side_effect=OSError("disk full")
    ), pytest.raises(OSError):
        job(spark, landing.folder, output)
    job(spark, landing.folder, output)
    assert sorted(row["response_id"] for row in table("staged_responses")) == [
        10,
        11,
        30,
    ]
    assert len(table("intake_facts")) == 3


def test_reassigned_response_refreshes_facts_for_both_submissions(
    spark, landing, output, table
):
    write_three_submissions(landing, INTAKE_FORM)
    loaders.intake_incremental_load(
        spark, landing.folder, output, post_load=refresh_all_facts
    )
    new_parent = make_submission(20, INTAKE_FORM)
    landing.land(
        submission_pages=[page(2, INTAKE_FORM, [new_parent])],
        submission_details=[detail(20, new_parent, {11: "999"})],
    )
    loaders.intake_incremental_load(
        spark, landing.folder, output, post_load=refresh_all_facts
    )
    weights = {
        fact["submission_id"]: fact["weighbridge_net_weight_kg"]
        for fact in table("intake_facts")
    }
    assert weights == {1: 100, 2: None, 3: 300, 20: 999}


def test_missing_form_id_raises_with_sample_rows_when_not_skipped(
    spark, landing, output, table
):
    null_form_submission = make_submission(1, None)
    landing.land(
        submission_pages=[page(1, 7, [null_form_submission])],
        submission_details=[detail(1, null_form_submission, {10: "100"})],
    )
    with pytest.raises(MissingKeyError, match='"response_id":10'):
        loaders.global_watermark_load(
            spark, landing.folder, output, form_ids=[7], skip_formless=False
        )
    assert table("staged_responses") == []
    assert sorted(event["status"] for event in table("run_events")) == [
        "FAILED",
        "RUNNING",
    ]


def test_nightly_run_stops_at_loader_without_active_forms(
    spark, landing, output, table
):
    write_three_submissions(landing, INTAKE_FORM)
    Warehouse(spark, landing.folder, output).replace(
        "form_registry",
        Warehouse(spark, landing.folder)
        .read("form_registry")
        .filter(f"form_id = {INTAKE_FORM}"),
    )
    steps = collect_rows(
        daily_factory_run(spark, landing.folder, output).orderBy("step_no")
    )
    assert [tuple(step.values())[2:] for step in steps] == [
        ("SUCCESS", 3, 3, utc(2026, 3, 3)),
        ("FAILED", None, None, None),
        ("NOT RUN", None, None, None),
        ("NOT RUN", None, None, None),
    ]
    (status,) = table("run_status")
    outcomes = [value for name, value in status.items() if name.endswith("_status")]
    assert outcomes == ["FAILED", "SUCCESS", "FAILED", "NOT RUN", "NOT RUN"]


def test_loader_raises_without_active_forms(spark, landing, output, control):
    write_three_submissions(landing, INTAKE_FORM)
    with pytest.raises(NoActiveFormsError, match="shift_report_etl"):
        loaders.shift_report_incremental_load(spark, landing.folder, output)
    assert control() == [("FAILED", None)]
