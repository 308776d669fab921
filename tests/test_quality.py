"""Tests comparing data quality checks on the wide tables with the brute-force reference."""

from collections import Counter

from passata.plans import quality as jobs
from tests.brute_force import pivots
from tests.brute_force import values as v
from tests.support import assert_rows_equal, collect_rows

DRUM_KEY = ("submission_id", "multi_key")


def test_drum_table_drift(spark, data):
    headers = pivots.filter_by_process_area(data, "staged_submissions", "DrumFill")
    staged_ids = {header["submission_id"] for header in headers}
    rebuilt_drums = v.groups(pivots.drums(headers, data["staged_responses"]), *DRUM_KEY)
    stored_drums = v.groups(
        (drum for drum in data["staged_drums"] if drum["submission_id"] in staged_ids),
        *DRUM_KEY,
    )
    columns = [name for name in data["staged_drums"][0] if name != "loaded_at_utc"]
    expected = []
    for key in {*rebuilt_drums, *stored_drums}:
        (new,), (old,) = rebuilt_drums[key] or [{}], stored_drums[key] or [{}]
        changed_columns = [
            name for name in columns if old and new and old[name] != new[name]
        ]
        row = {
            **dict(zip(DRUM_KEY, key, strict=True)),
            "drift": "missing" if not old else "orphaned" if not new else "outdated",
            "changed_columns": changed_columns,
            "overstated_content_kg": (old.get("content_weight") or 0)
            - (new.get("content_weight") or 0),
        }
        expected += [row] if changed_columns or not (old and new) else []
    assert_rows_equal(jobs.drum_table_drift(spark, data.folder), expected)


def test_drum_weight_audit(spark, data):
    barcode_counts = Counter(
        v.trim(drum["barcode"]).upper() for drum in data["staged_drums"]
    )
    expected = []
    for drum in data["staged_drums"]:
        gross, packaging, content = weights = [
            drum[f"{part}_weight"] for part in ("gross", "packaging", "content")
        ]
        discrepancy = None if None in weights else round(gross - packaging - content, 6)
        barcode = v.trim(drum["barcode"]).upper()
        checks = {
            "weights_do_not_add_up": abs(discrepancy or 0) > 0.5,
            "weight_not_positive": any(
                weight is not None and weight <= 0 for weight in weights
            ),
            "barcode_reused": barcode and barcode_counts[barcode] > 1,
        }
        if issues := [issue for issue, applies in checks.items() if applies]:
            expected.append({**drum, "unexplained_kg": discrepancy, "issues": issues})
    assert_rows_equal(jobs.drum_weight_audit(spark, data.folder), expected)


def test_unmapped_labels(spark, landing):
    responses = [
        *[
            (1, " Net Weight\n", "1"),
            (1, "net weight", "2"),
            (2, "net weight ", "3"),
            (2, "net weight", "3"),
        ],
        *[
            (1, "Net Weigt", "4"),
            (1, "Net Weigt", " "),
            (1, "Weather", "dry"),
            (1, None, "5"),
            (1, "Unused", None),
        ],
        *[(3, "Seies Number", "S1"), (3, "Net Weight", "6"), (3, "Geoss Weight", "7")],
        *[(4, "Any", "8"), (5, "Any", "9")],
    ]
    responses = [
        (*response, " ") for response in (*responses, (3, "Gross Weight", "250"))
    ]
    responses += [
        (form_id, label, "1", "2")
        for form_id, label in (
            (1, "Net Weight"),
            (3, "Start Date"),
            (3, "Gross Weight"),
        )
    ]
    form_areas = [
        (1, "Intake"),
        (1, "Intake"),
        (2, "Intake"),
        (3, "DrumFill"),
        (4, "Lab"),
        (4, None),
    ]
    ids = {"response_id": 1, "submission_id": 1}
    landing.land(
        form_registry=[
            {"form_id": form_id, "process_area": area} for form_id, area in form_areas
        ],
        staged_responses=[
            {
                **ids,
                "form_id": form_id,
                "label": label,
                "value_text": text,
                "multi_key": multi_key,
            }
            for form_id, label, text, multi_key in responses
        ],
    )
    assert {
        tuple(row.values())
        for row in collect_rows(jobs.unmapped_labels(spark, landing.folder))
    } == {
        ("Intake", "net weight", False, 2, 3, "Net Weight"),
        ("Intake", "Net Weigt", False, 1, 1, "Net Weight"),
        ("Intake", "Weather", False, 1, 1, None),
        ("Intake", "", False, 1, 1, None),
        ("Intake", "Net Weight", True, 1, 1, "Net Weight"),
        ("DrumFill", "Net Weight", False, 1, 1, None),
        ("DrumFill", "Geoss Weight", False, 1, 1, "Gross Weight"),
        ("DrumFill", "Gross Weight", False, 1, 1, "Gross Weight"),
        ("DrumFill", "Start Date", True, 1, 1, "Start Date"),
    }
