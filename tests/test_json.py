"""Test that valid but unusual JSON parses the same regardless of session config. All payloads are synthetic."""

import pytest

from passata.plans import landing as jobs
from tests.support import collect_rows, utc


@pytest.fixture
def stock_session(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.variant.allowDuplicateKeys")
    return session


def write_response_details(landing, *responses):
    """Write one submission detail per JSON fragment, using the fragment as the fields of its only response."""
    fetch_metadata = {"fetched_at_utc": utc(2026, 3, 1), "http_status": 200}
    bodies = (
        '{"id": 1, "form_id": 1, "responses": [{"id": 1, %s}]}' % response
        for response in responses
    )
    return landing.land(
        submission_details=[
            {**fetch_metadata, "fetch_id": n, "submission_id": n, "body": body}
            for n, body in enumerate(bodies)
        ]
    )


@pytest.mark.parametrize("job", [jobs.flatten_responses, jobs.flatten_drum_responses])
def test_handles_duplicate_keys_and_whole_number_floats(stock_session, landing, job):
    write_response_details(
        landing,
        '"value": "first", "value": "last", "multi_key": 1.0, "label": 2.00',
        r'"value": [12.0, -0.0, 1.05, 3, "4.0, \"5.0]"], "multi_key": 1, "label": "6.0 "',
        '"value": 123456789.0',
    )
    df = (
        job(stock_session, landing.folder)
        .orderBy("submission_id")
        .select("value_text", "multi_key", "label")
    )
    assert df.collect() == [
        ("last", "1.0", "2.0"),
        (r'[12.0,-0.0,1.05,3,"4.0, \"5.0]"]', "1", "6.0 "),
        ("123456789.0", None, None),
    ]


def test_accepts_very_long_values_and_quarantines_malformed_json(
    stock_session, landing
):
    long_text = "x" * 20_100_000
    valid_responses = (
        f'"value": "{long_text}"',
        f'"value": "kept", "noise": {"7" * 1100}',
    )
    write_response_details(
        landing,
        *valid_responses,
        "'value': 1",
        '"value": NaN',
        '"value": 01',
        '"value": 1}]}, {"a": [{',
    )
    rows = collect_rows(
        jobs.flatten_responses(stock_session, landing.folder).orderBy("submission_id")
    )
    assert [len(row["value_text"]) for row in rows] == [len(long_text), 4]
    assert [
        row.reason
        for row in jobs.detail_quarantine(stock_session, landing.folder).collect()
    ] == ["bad_json"] * 4
