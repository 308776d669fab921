"""Test the catalog jobs against a plain Python reference implementation."""

import csv
import json
from collections import Counter
from pathlib import Path

import pytest

from passata.operators import crawls
from passata.plans import catalog as jobs
from passata.scratch import materialize
from passata.sources.catalog import explode_catalog_entries
from passata.sources.warehouse import Warehouse
from tests.awkward import START_URL
from tests.brute_force import values as v
from tests.support import assert_rows_equal

KEYWORDS = ("grv", "tomato", "drum", "fill", "production", "intake")


def parse_page(row):
    body = v.parse_json(row["body"]) if row["http_status"] == 200 else None
    envelope = body if isinstance(body, dict) else {"results": body}
    forms = [
        {
            **row,
            **{key: v.text(item.get(key)) for key in ("name", "status", "updated_at")},
            "entry_position": position,
            "form_id": v.parse_id(item.get("id")),
            "keywords": [
                word
                for word in KEYWORDS
                if word in (v.text(item.get("name")) or "").lower()
            ],
        }
        for position, item in v.parse_json_objects(envelope.get("results")).items()
    ]
    failed = not isinstance(body, list | dict)
    next_url = v.text(envelope.get("next"))
    return {
        **row,
        "failed": failed,
        "next": next_url,
        "forms": forms,
        "form_count": len(forms),
    }


def get_crawled_pages(data):
    pages = {
        (row["crawl_id"], row["url"]): {
            **parse_page(row),
            "page_position": None,
            "end_reason": None,
        }
        for row in data["catalog_pages"]
    }
    for crawl_id in {crawl_id for crawl_id, _ in pages}:
        page = pages.get((crawl_id, START_URL))
        position = 1
        while page:
            page["page_position"], next_page = position, pages.get(
                (crawl_id, page["next"])
            )
            end_conditions = {
                "failed": page["failed"],
                "complete": not page["next"],
                "loop": next_page and next_page["page_position"],
                "missing_page": not next_page,
            }
            page["end_reason"] = next(
                (reason for reason, applies in end_conditions.items() if applies), None
            )
            page = None if page["end_reason"] else next_page
            position = position + 1
    return list(pages.values())


def expected_exported_forms(data):
    pages = sorted(get_crawled_pages(data), key=v.sort_key("crawl_id", "page_position"))
    by_crawl = v.groups(
        (form for page in pages if page["page_position"] for form in page["forms"]),
        "crawl_id",
    )
    return [
        {**form, "form_position": position}
        for forms in by_crawl.values()
        for position, form in enumerate(forms, 1)
    ]


def test_catalog_link_walk(spark, data):
    assert_rows_equal(
        jobs.catalog_link_walk(spark, data.folder), get_crawled_pages(data)
    )


@pytest.mark.parametrize("short_crawl", [0, 4])
def test_page_positions_do_not_depend_on_short_crawl_threshold(
    spark, data, short_crawl
):
    links = materialize(
        crawls.extract_page_links(
            explode_catalog_entries(Warehouse(spark, data.folder).read("catalog_pages"))
        )
    )
    expected = [page for page in get_crawled_pages(data) if page["page_position"]]
    assert_rows_equal(
        crawls.compute_page_positions(links, short_crawl=short_crawl), expected
    )


def test_form_catalog_export(spark, data, output):
    expected = expected_exported_forms(data)
    result = jobs.form_catalog_export(spark, data.folder, output)
    assert_rows_equal(result, expected)

    json_paths = sorted(Path(output).glob("exports/form_catalog_json/*/*.json"))
    json_records = [
        json.loads(line)
        for path in json_paths
        for line in path.read_bytes().splitlines()
    ]
    assert json_records == [
        {name: form[name] for name in result.columns} for form in expected
    ]
    text = "".join(path.read_text("utf-8") for path in json_paths)
    assert {
        char for form in expected for char in form["name"] or "" if not char.isascii()
    } <= set(text)

    columns = ["form_id", "name", "status", "updated_at"]
    csv_records = []
    for path in sorted(Path(output).glob("exports/form_catalog_csv/*/*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == columns
        csv_records += rows
    assert csv_records == [
        ["" if form[name] is None else str(form[name]) for name in columns]
        for form in expected
    ]

    warehouse = Warehouse(spark, data.folder, output)
    assert_rows_equal(
        warehouse.read("catalog_keyword_matches"),
        (form for form in expected if form["keywords"]),
    )
    assert_rows_equal(
        warehouse.read("catalog_recent_forms"), expected_recent_forms(data)
    )


def expected_recent_forms(data):
    newest_first = sorted(
        expected_exported_forms(data),
        key=lambda form: form["updated_at"] or "",
        reverse=True,
    )
    return [
        {**form, "recency_rank": rank}
        for forms in v.groups(newest_first, "crawl_id").values()
        for rank, form in enumerate(forms[:20], start=1)
    ]


def test_recent_forms_top20(spark, data):
    assert_rows_equal(
        jobs.recent_forms_top20(spark, data.folder), expected_recent_forms(data)
    )


def test_form_keyword_filter(spark, data):
    expected = [
        form
        for page in get_crawled_pages(data)
        for form in page["forms"]
        if form["keywords"]
    ]
    assert_rows_equal(jobs.form_keyword_filter(spark, data.folder), expected)


def test_registry_catalog_coverage(spark, data):
    forms = (form for page in get_crawled_pages(data) for form in page["forms"])
    latest_entries = v.max_row_per_key(
        forms, "form_id", "fetched_at_utc", "crawl_id", "url", "entry_position"
    )
    registry_by_form = dict(v.groups(data["form_registry"], "form_id"))
    staged_counts = Counter(row["form_id"] for row in data["staged_submissions"])
    expected = []
    for form_id in {*latest_entries, *registry_by_form, *staged_counts} - {None}:
        entry = latest_entries.get(form_id, {})
        is_active = any(row["is_active"] for row in registry_by_form.get(form_id, []))
        expected.append(
            {
                "form_id": form_id,
                "name": entry.get("name"),
                "catalog_status": entry.get("status"),
                "in_catalog": form_id in latest_entries,
                "registered": form_id in registry_by_form,
                "active": is_active,
                "staged_count": staged_counts[form_id],
                "needs_review": bool(entry.get("keywords")) and not is_active,
            }
        )
    assert_rows_equal(jobs.registry_catalog_coverage(spark, data.folder), expected)
