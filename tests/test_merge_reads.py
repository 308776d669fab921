"""Tests that merges look up matching rows once and collect counts during the write. All test data is synthetic."""

import re

import pytest

from passata.operators import joins
from passata.plans.nightly import daily_factory_run
from passata.sinks.upserts import reload_into, upsert_into
from passata.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, collect_rows, count_scans, utc
from tests.test_recovery import (
    DRUM_FORM,
    INTAKE_FORM,
    detail,
    write_three_submissions,
    page,
    make_submission,
)
from tests.test_scaling import get_plan
from tests.test_warehouse import headers


@pytest.fixture
def tables(spark, landing, output):
    existing_rows = [
        {"submission_id": key, "status": "old", "raw_json": f"body {key}"}
        for key in (1, 1, 2, 3, None)
    ]
    return Warehouse(
        spark, landing.land(staged_submissions=existing_rows).folder, output
    )


@pytest.mark.parametrize("broadcast_keys", [1, joins.MAX_BROADCAST_KEYS])
def test_upsert_with_duplicate_and_null_keys_looks_up_matches_once(
    spark, tables, plans, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    merged = upsert_into(
        tables,
        "staged_submissions",
        headers(spark, [1, 3, 4, None], None),
        ["submission_id"],
    )
    assert merged.counts == {"UPDATE": 2, "INSERT": 2}
    assert (
        count_scans("in/staged_submissions", plans),
        count_scans("out/staged_submissions", plans),
    ) == (2, 0)
    assert (merged.replaced_count, merged.growth) == (3, 1)
    columns = ("submission_id", "status", "raw_json", "merge_action")
    expected = [
        (1, None, "body 1", "UPDATE"),
        (2, "old", "body 2", "KEPT"),
        (3, None, "body 3", "UPDATE"),
        (4, None, None, "INSERT"),
        (None, None, None, "INSERT"),
        (None, "old", "body None", "KEPT"),
    ]
    assert_rows_equal(
        merged.table.select(*columns),
        (dict(zip(columns, row, strict=True)) for row in expected),
    )


def test_empty_merge_counts_only_rows_deleted_by_reload(spark, tables):
    empty_df = tables.read("staged_submissions").limit(0)
    merged = upsert_into(tables, "staged_submissions", empty_df, ["submission_id"])
    assert (merged.counts, merged.growth, merged.table.count()) == ({}, 0, 5)
    merged = reload_into(
        tables, "staged_submissions", empty_df, spark.range(2).toDF("submission_id")
    )
    assert (merged.counts, merged.growth, merged.table.count()) == ({}, -2, 3)


def test_nightly_run_counts_staging_rows_from_single_snapshot(spark, landing, output):
    write_three_submissions(landing, INTAKE_FORM)
    drum_submission = make_submission(5, DRUM_FORM)
    staged_keys = [(10, 1), (10, 1), (50, 5), (50, 5), (51, 5), (90, 9), (90, 9)]
    landing.land(
        form_registry=[
            {"form_id": 3, "etl_process_name": "shift_report_etl", "is_active": True}
        ],
        submission_pages=[
            page(2, DRUM_FORM, [drum_submission, make_submission(6, DRUM_FORM)])
        ],
        submission_details=[detail(5, drum_submission, {52: None})],
        staged_responses=[
            {"response_id": response_id, "submission_id": submission_id, "form_id": 1}
            for response_id, submission_id in staged_keys
        ],
    )
    steps_df = daily_factory_run(spark, landing.folder, output)
    assert sorted(tuple(step.values()) for step in collect_rows(steps_df)) == [
        (1, "intake", "SUCCESS", 3, 8, utc(2026, 3, 3)),
        (2, "drum_fill", "SUCCESS", 4, 6, utc(2026, 3, 6)),
        (3, "shift_report", "SUCCESS", 4, 6, None),
        (4, "report", "SUCCESS", 4, 6, None),
    ]
    assert (
        Warehouse(spark, landing.folder, output).read("staged_responses").count() == 6
    )
    assert (
        len(set(re.findall(r"/out/staged_responses/[\w-]+", get_plan(steps_df)))) == 1
    )
