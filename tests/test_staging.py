"""Tests for individual staging merge steps, compared with brute-force reference implementations."""

from passata.plans import staging as jobs
from tests.brute_force import loads, payloads
from tests.brute_force import values as v
from tests.support import assert_rows_equal


def test_submission_merge(spark, data, output):
    source = payloads.get_last_sighting_per_submission(
        row for row in payloads.get_matching_sightings(data) if row["created_at_utc"]
    )
    expected = loads.upsert(
        data["staged_submissions"], source.values(), "submission_id"
    )
    for rows in (expected, loads.expected_rerun_result(expected)):
        assert_rows_equal(jobs.submission_merge(spark, data.folder, output), rows)


def test_wide_header_upsert(spark, data):
    expected = loads.upsert(
        data["staged_submissions"], payloads.get_valid_details(data), "submission_id"
    )
    assert_rows_equal(jobs.wide_header_upsert(spark, data.folder), expected)


def test_response_merge(spark, data, output):
    source = loads.deduplicate_responses(
        row
        for row in payloads.parse_responses_lenient(
            payloads.get_latest_details(data).values()
        )
        if row["form_id"]
    )
    expected = loads.upsert(data["staged_responses"], source, "response_id")
    for rows in (expected, loads.expected_rerun_result(expected)):
        assert_rows_equal(jobs.response_merge(spark, data.folder, output), rows)


def test_response_delete_reload(spark, data, output):
    expected = loads.reload_responses(
        data["staged_responses"], payloads.get_valid_details(data)
    )
    for _ in range(2):
        assert_rows_equal(
            jobs.response_delete_reload(spark, data.folder, output), expected
        )


def test_revised_response_changes(spark, data):
    current = payloads.get_latest_details(data)
    staged = v.groups(data["staged_responses"], "submission_id")
    expected = []
    for submission_id in current.keys() & staged.keys():
        old = v.max_row_per_key(
            staged[submission_id],
            "response_id",
            "loaded_at_utc",
            "response_ordinal",
            "value_text",
        )
        new = v.max_row_per_key(
            payloads.parse_responses_lenient([current[submission_id]]),
            "response_id",
            "response_ordinal",
        )
        for response_id in old.keys() | new.keys():
            old_value, new_value = (
                snapshot.get(response_id, {}).get("value_text")
                for snapshot in (old, new)
            )
            change_type = (
                "ADDED"
                if response_id not in old
                else "REMOVED" if response_id not in new else "CHANGED"
            )
            if change_type != "CHANGED" or old_value != new_value:
                key = {"submission_id": submission_id, "response_id": response_id}
                expected.append(
                    {
                        **key,
                        "change_type": change_type,
                        "old_value": old_value,
                        "new_value": new_value,
                    }
                )
    assert_rows_equal(jobs.revised_response_changes(spark, data.folder), expected)
