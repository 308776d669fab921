"""Test that the fact tables share a single scan of staging. All test data is synthetic."""

import pytest

from passata.operators import joins
from passata.plans.fact_tables import refresh_all_facts
from passata.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, count_scans

PROCESS_AREA_BY_FORM = {1: "Intake", 2: "DrumFill", 3: "ShiftReport", 4: None}
FORM_BY_SUBMISSION = {10: 1, 15: 1, 20: 2, 30: 3, 40: 4, 50: None}
COLUMNS = (
    "response_id",
    "submission_id",
    "form_id",
    "multi_key",
    "label",
    "value_text",
)
ANSWERS = [
    (1, 10, 1, None, "Net Weight", "5"),
    (2, 10, 9, " ", "Net Weight", "7"),
    (3, 15, 1, None, "Net Weight", "9"),
    (4, 20, 2, "a", "Barcode", None),
    (5, 30, 3, "a", "Broken Bins", "2"),
    (5, 30, 3, "a", "Broken Bins", "2"),
    (6, 40, 4, None, None, None),
    (7, None, 4, None, "Note", "ownerless"),
]


@pytest.fixture
def tables(spark, landing, output):
    landing.land(
        form_registry=[
            {"form_id": form_id, "process_area": area}
            for form_id, area in PROCESS_AREA_BY_FORM.items()
        ],
        staged_submissions=[
            {"submission_id": submission_id, "form_id": form_id}
            for submission_id, form_id in FORM_BY_SUBMISSION.items()
        ],
        staged_responses=[
            dict(zip(COLUMNS, response, strict=True)) for response in ANSWERS
        ],
    )
    return Warehouse(spark, landing.folder, output)


@pytest.mark.parametrize(
    ("broadcast_keys", "scans"), [(joins.MAX_BROADCAST_KEYS, 1), (1, 5)]
)
def test_refresh_scans_responses_once_when_keys_fit_broadcast_limit(
    spark, tables, plans, monkeypatch, broadcast_keys, scans
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    refresh_all_facts(tables, spark.range(10, 70, 10).toDF("submission_id"))
    assert count_scans("staged_responses", plans) == scans
    expected = {
        "intake_facts": {"submission_id": 10, "weighbridge_net_weight_kg": 7},
        "staged_drums": {"submission_id": 20, "multi_key": "a", "barcode": None},
        "shift_facts": {"submission_id": 30, "broken_bins": 2},
        "field_facts": {
            "submission_id": 40,
            "multi_key": "",
            "label": "",
            "value_text": None,
        },
    }
    for table, row in expected.items():
        assert_rows_equal(tables.read(table).select(*row), [row])


def test_refresh_with_no_submissions_produces_no_rows(spark, tables):
    merge_results = refresh_all_facts(tables, spark.range(0).toDF("submission_id"))
    assert [result.table.count() for result in merge_results] == [0, 0, 0, 0]
