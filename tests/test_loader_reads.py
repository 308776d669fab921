"""Test that a loader computes each of its metrics only once. All test data is synthetic."""

from passata.operators.registry import INTAKE_PROCESS
from passata.plans.loaders import INTAKE_SETTINGS, load_from_watermark
from passata.sources.warehouse import Warehouse
from tests.support import count_scans, utc
from tests.test_recovery import INTAKE_FORM, REGISTRY, detail, page, make_submission


def load_intake(spark, landing, output):
    return load_from_watermark(
        Warehouse(spark, landing.folder, output), INTAKE_PROCESS, INTAKE_SETTINGS
    )


def test_load_with_duplicates_and_nulls_computes_page_cutoffs_and_batch_bounds_once(
    spark, landing, output, plans
):
    first = make_submission(1, INTAKE_FORM)
    second = make_submission(2, INTAKE_FORM)
    first_page = page(
        1,
        INTAKE_FORM,
        [first, first, second, {**make_submission(4, INTAKE_FORM), "id": None}],
    )
    orphan_page = page(2, INTAKE_FORM, [make_submission(9, INTAKE_FORM)], page_no=2)
    landing.land(
        form_registry=REGISTRY,
        submission_pages=[
            first_page,
            first_page,
            orphan_page,
            {**page(3, INTAKE_FORM, []), "body": None},
        ],
        submission_details=[
            detail(1, first, {10: None, None: "1"}),
            detail(2, second, {10: "2", 20: "3"}),
        ],
    )
    result = load_intake(spark, landing, output)
    assert list(result.run.counters.values()) == [4, 2, 3, 2, 0, 2, 0]
    assert (result.watermark, result.run.warnings) == (
        utc(2026, 3, 4),
        ["incomplete listings: 2"],
    )
    assert count_scans("submission_pages", plans) == 2
    assert sum("ran_dry" in plan for plan in plans) == 1
    assert sum("min(submission_id" in plan for plan in plans) == 1


def test_load_without_pages_reports_zero_counts(spark, landing, output):
    landing.land(form_registry=REGISTRY, submission_pages=[], submission_details=[])
    result = load_intake(spark, landing, output)
    assert (
        set(result.run.counters.values()),
        result.watermark,
        result.run.warnings,
    ) == ({0}, None, [])
