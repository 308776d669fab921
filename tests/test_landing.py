"""Test the jobs that read landed pages and details against a plain Python reference implementation."""

import json

import pytest

from passata.errors import MissingKeyError
from passata.plans import landing as jobs
from passata.sources.warehouse import Warehouse
from tests.brute_force import payloads
from tests.brute_force import values as v
from tests.support import assert_rows_equal, collect_rows, utc


def sightings_by_id(data):
    by_id = v.groups(payloads.sightings(payloads.pages(data)), "submission_id")
    return {
        submission_id: entries
        for submission_id, entries in by_id.items()
        if submission_id is not None
    }


def test_list_page_sightings(spark, data, output):
    pages = payloads.pages(data)
    assert_rows_equal(
        jobs.list_page_sightings(spark, data.folder, output), payloads.sightings(pages)
    )
    failed_pages = [page for page in pages if page["envelope"] == "failed"]
    assert_rows_equal(
        Warehouse(spark, data.folder, output).read("failed_pages"), failed_pages
    )


def test_list_page_profile(spark, data):
    assert_rows_equal(jobs.list_page_profile(spark, data.folder), payloads.pages(data))


def test_page_cutoff(spark, data):
    assert_rows_equal(
        jobs.page_cutoff(spark, data.folder),
        payloads.apply_page_cutoff(payloads.pages(data)),
    )


def test_two_consecutive_unmatched_pages_stop_pagination_only_after_a_match(
    spark, landing
):
    match_counts = {1: [0, 5, 0, 0, 7], 2: [0, 0, 0, 5], 3: [5, 0, 5, 0, 5]}
    landing.land(
        submission_pages=[
            {
                "listing_id": listing_id,
                "page_no": page_no,
                "requested_form_id": 1,
                "fetched_at_utc": utc(2026, 3, 16),
                "http_status": 200,
                "body": json.dumps(
                    [{"form_id": 1}] * matches + [{"form_id": 2}] * (100 - matches)
                ),
            }
            for listing_id, counts in match_counts.items()
            for page_no, matches in enumerate(counts, start=1)
        ]
    )
    pages = collect_rows(jobs.page_cutoff(spark, landing.folder))
    assert [
        (page["listing_id"], page["page_no"]) for page in pages if not page["kept"]
    ] == [(1, 5)]
    assert [
        (page["page_no"], page["stop_reason"]) for page in pages if page["stop_reason"]
    ] == [(4, "no_match")]


def test_trial_batch_cap(spark, data):
    by_form = v.groups(
        (row for row in payloads.get_matching_sightings(data) if row["submission_id"]),
        "form_id",
    )
    expected = [
        {**row, "form_rank": rank}
        for entries in by_form.values()
        for rank, row in enumerate(entries[:5], start=1)
    ]
    assert_rows_equal(jobs.trial_batch_cap(spark, data.folder), expected)


def test_last_seen_submissions(spark, data):
    expected = [
        {
            **entries[-1],
            "sighting_count": len(entries),
            "first_seen_at": entries[0]["fetched_at_utc"],
            "last_seen_at": entries[-1]["fetched_at_utc"],
            "batch_position": position,
        }
        for position, entries in enumerate(sightings_by_id(data).values(), start=1)
    ]
    assert_rows_equal(jobs.last_seen_submissions(spark, data.folder), expected)


def test_latest_header_dedupe(spark, data):
    sort_key = v.sort_key("created_at_utc", "form_id", *payloads.SIGHTING_ORDER)
    expected = [
        {
            **payloads.with_defaults(max(entries, key=sort_key)),
            "sighting_count": len(entries),
        }
        for entries in sightings_by_id(data).values()
    ]
    assert_rows_equal(jobs.latest_header_dedupe(spark, data.folder), expected)


@pytest.mark.parametrize("job", [jobs.flatten_responses, jobs.typed_response_values])
def test_lenient_response_parsing(spark, data, job):
    assert_rows_equal(
        job(spark, data.folder),
        payloads.parse_responses_lenient(payloads.get_latest_details(data).values()),
    )


def test_flatten_drum_responses(spark, data):
    assert_rows_equal(
        jobs.flatten_drum_responses(spark, data.folder),
        payloads.parse_responses_strict(payloads.get_valid_details(data)),
        ["value_json"],
    )


def test_response_length_audit(spark, data):
    limits = {
        "field_type": (100, 255),
        "label": (500, 1000),
        "export_label": (500, 1000),
        "multi_key": (200, 500),
    }
    expected = [
        {
            **row,
            "field_name": name,
            "field_length": length,
            "length_limit": limit,
            "over_shift_limit": length > shift_limit,
        }
        for row in payloads.parse_responses_lenient(
            payloads.get_latest_details(data).values()
        )
        for name, (limit, shift_limit) in limits.items()
        if (length := len(row[name] or "")) > limit
    ]
    assert_rows_equal(jobs.response_length_audit(spark, data.folder), expected)


def test_form_id_fallback(spark, data):
    latest_details = payloads.get_latest_details(data)
    expected = []
    for submission_id, entries in sightings_by_id(data).items():
        list_form_id = entries[-1]["form_id"]
        detail_form_id = latest_details.get(submission_id, {}).get("form_id")
        row = {
            "submission_id": submission_id,
            "list_form_id": list_form_id,
            "detail_form_id": detail_form_id,
            "detail_first_form_id": detail_form_id or list_form_id or None,
            "list_first_form_id": v.first_not_null(list_form_id, detail_form_id)
            or None,
            "forms_differ": bool(
                list_form_id and detail_form_id and list_form_id != detail_form_id
            ),
        }
        expected += [row] if submission_id else []
    assert_rows_equal(jobs.form_id_fallback(spark, data.folder), expected)


def test_detail_quarantine(spark, data, output):
    fetches = payloads.fetches(data)
    sort_key = v.sort_key("fetched_at_utc", "fetch_id")
    valid_fetches = [fetch for fetch in fetches if not fetch["reason"]]
    valid_by_submission = v.groups(valid_fetches, "submission_id")
    quarantined_fetches = [
        {
            **fetch,
            "recovered": any(
                sort_key(valid_fetch) > sort_key(fetch)
                for valid_fetch in valid_by_submission[fetch["submission_id"]]
            ),
        }
        for fetch in fetches
        if fetch["reason"]
    ]
    assert_rows_equal(
        jobs.detail_quarantine(spark, data.folder, output), quarantined_fetches
    )
    warehouse = Warehouse(spark, data.folder, output)
    assert_rows_equal(
        warehouse.read("quarantined_fetches").select("fetch_id", "body", "reason"),
        quarantined_fetches,
    )
    assert_rows_equal(warehouse.read("sound_fetches"), valid_fetches)


def test_null_key_check(spark, data):
    entries = payloads.sightings(payloads.pages(data))
    responses = [
        {"item": item, "id": v.parse_id(item.get("id")), "form_id": detail["form_id"]}
        for detail in payloads.get_latest_details(data).values()
        for item in detail["responses"].values()
    ]
    checks = {
        "list_id": (entries, "submission_id"),
        "list_form": (entries, "form_id"),
        "list_created_at": (entries, "created_at_utc"),
        "response_id": (responses, "id"),
        "response_form": (responses, "form_id"),
    }
    results = collect_rows(jobs.null_key_check(spark, data.folder))
    assert sorted(result["check_name"] for result in results) == sorted(checks)
    for result in results:
        rows, key = checks[result["check_name"]]
        invalid_items = [row["item"] for row in rows if not row[key]]
        assert (result["checked_rows"], result["bad_rows"], result["passed"]) == (
            len(rows),
            len(invalid_items),
            not invalid_items,
        )
        assert (
            json.loads(result["sample_json"]) in invalid_items
            if invalid_items
            else result["sample_json"] is None
        )


def test_strict_null_key_check_raises_with_sample_row(spark, landing):
    page = {
        "listing_id": 1,
        "page_no": 1,
        "requested_form_id": 1,
        "fetched_at_utc": utc(2026, 3, 16),
    }
    body = '[{"id": 5, "created_at": "2026-03-16"}]'
    landing.land(
        submission_pages=[{**page, "http_status": 200, "body": body}],
        submission_details=[],
    )
    with pytest.raises(MissingKeyError, match='list_form: 1 rows, such as .*"id":5'):
        jobs.null_key_check(spark, landing.folder, strict=True)


def test_detail_retry_queue(spark, data):
    attempts = v.groups(
        sorted(payloads.fetches(data), key=v.sort_key("fetched_at_utc", "fetch_id")),
        "submission_id",
    )
    queue = [
        {
            **entry,
            "attempts": len(attempts[submission_id]),
            "last_attempt_at": (
                attempts[submission_id][-1]["fetched_at_utc"]
                if attempts[submission_id]
                else None
            ),
            "last_http_status": (
                attempts[submission_id][-1]["http_status"]
                if attempts[submission_id]
                else None
            ),
        }
        for submission_id, entry in payloads.get_last_sighting_per_submission(
            payloads.get_matching_sightings(data)
        ).items()
        if submission_id
        and not any(fetch["usable"] for fetch in attempts[submission_id])
    ]
    for rows in v.groups(queue, "form_id").values():
        earliest_created_at = min(
            filter(None, (row["created_at_utc"] for row in rows)), default=None
        )
        for row in rows:
            row["hold_watermark_at"] = earliest_created_at
    assert_rows_equal(jobs.detail_retry_queue(spark, data.folder), queue)
