"""Reference parsers for submission list pages and detail payloads."""

from itertools import count

from tests.brute_force import values as v

SIGHTING_ORDER = ("fetched_at_utc", "listing_id", "page_no", "entry_position")
INVALID = object()


def header(item):
    return {
        "form_id": v.parse_id(item.get("form_id")),
        **{
            name: v.text(item.get(name))
            for name in ("submission_number", "submission_name", "status")
        },
        "created_at_utc": v.instant(item.get("created_at")),
        "revision": (
            item["revision"] if isinstance(item.get("revision"), bool) else None
        ),
    }


def with_defaults(entry):
    status = entry["status"] if "status" in entry["item"] else "completed"
    return {**entry, "revision": bool(entry["revision"]), "status": status}


def pages(data, envelopes=("items", "submissions")):
    deduplicated = {
        (row["listing_id"], row["page_no"]): row for row in data["submission_pages"]
    }
    return [_parse_page(row, envelopes) for row in deduplicated.values()]


def _parse_page(row, envelopes):
    body = v.parse_json(row["body"], INVALID) if row["http_status"] == 200 else INVALID
    entries_by_envelope = (
        {"failed": []}
        if body is INVALID
        else {"array": body} if isinstance(body, list) else {}
    )
    if isinstance(body, dict):
        keys = (
            ["data"]
            if "data" in body
            else [key for key in envelopes if v.array(body.get(key))]
        )
        entries_by_envelope = {key: v.array(body[key]) for key in keys}
    envelope, raw_entries = next(iter(entries_by_envelope.items()), ("none", []))
    entries = [
        {
            **row,
            **header(item),
            "item": item,
            "entry_position": position,
            "submission_id": v.parse_id(item.get("id")),
            "is_matching": v.parse_id(item.get("form_id")) == row["requested_form_id"],
        }
        for position, item in v.parse_json_objects(raw_entries).items()
    ]
    return {
        **row,
        "envelope": envelope,
        "sightings": entries,
        "entry_count": len(raw_entries),
        "matching_count": sum(entry["is_matching"] for entry in entries),
        "encoded_count": sum(
            isinstance(raw_entries[entry["entry_position"] - 1], str)
            for entry in entries
        ),
        "form_ids": sorted({entry["form_id"] for entry in entries} - {None}),
    }


def apply_page_cutoff(all_pages, no_match=True, size="entry_count"):
    stop_reasons = {}
    for listing_id, listing_pages in v.groups(all_pages, "listing_id").items():
        pages_by_no = {page["page_no"]: page for page in listing_pages}
        match_history = ""
        for page_no in count(1):
            if page_no not in pages_by_no:
                break
            page = pages_by_no[page_no]
            match_history += "x" if page["matching_count"] else "."
            conditions = {
                "failed": page["envelope"] == "failed",
                "empty": page["entry_count"] == 0,
                "no_match": no_match
                and match_history.endswith("..")
                and "x" in match_history,
                "short": page[size] < 100,
            }
            stop_reasons[listing_id, page_no] = next(
                (reason for reason, is_met in conditions.items() if is_met), None
            )
            if stop_reasons[listing_id, page_no]:
                break
    keyed_pages = (((page["listing_id"], page["page_no"]), page) for page in all_pages)
    return [
        {**page, "kept": key in stop_reasons, "stop_reason": stop_reasons.get(key)}
        for key, page in keyed_pages
    ]


def sightings(parsed_pages):
    """Return the list entries of pages within the pagination cutoff, sorted by ``SIGHTING_ORDER``."""
    entries = (
        entry
        for page in parsed_pages
        if page.get("kept", True)
        for entry in page["sightings"]
    )
    return sorted(entries, key=v.sort_key(*SIGHTING_ORDER))


def get_matching_sightings(data):
    return [entry for entry in sightings(pages(data)) if entry["is_matching"]]


def get_last_sighting_per_submission(entries):
    return {
        entry["submission_id"]: entry
        for entry in entries
        if entry["submission_id"] is not None
    }


def fetches(data):
    return [
        _parse_fetch(row)
        for row in {row["fetch_id"]: row for row in data["submission_details"]}.values()
    ]


def _parse_fetch(row):
    body = v.parse_json(row["body"], INVALID)
    item = body if isinstance(body, dict) else {}
    responses = v.parse_json_objects(item.get("responses"))
    responses_with_ids = [
        response for response in responses.values() if v.parse_id(response.get("id"))
    ]
    error_checks = {
        "http_error": row["http_status"] != 200,
        "bad_json": body is INVALID,
        "not_object": item is not body,
        "missing_id": not v.parse_id(item.get("id")),
        "missing_form": not v.parse_id(item.get("form_id")),
        "bad_response": len(responses_with_ids) < len(v.array(item.get("responses"))),
    }
    reason = next((reason for reason, failed in error_checks.items() if failed), None)
    return {
        **row,
        **header(item),
        **{name: v.parse_id(item.get(name)) for name in ("department_id", "user_id")},
        "item": item,
        "responses": responses,
        "reason": reason,
        "usable": reason in (None, "missing_form", "bad_response"),
        "revision": bool(item.get("revision")),
        "client_guid": v.text(item.get("client_guid")),
        "revised_at_utc": v.instant(item.get("revised_at")),
        "raw_json": row["body"],
    }


def get_latest_details(data):
    usable_fetches = (fetch for fetch in fetches(data) if fetch["usable"])
    return v.max_row_per_key(
        usable_fetches, "submission_id", "fetched_at_utc", "fetch_id"
    )


def get_valid_details(data):
    return [
        detail
        for detail in get_latest_details(data).values()
        if detail["reason"] is None
    ]


def _iter_responses_with_ids(details):
    for detail in details:
        for ordinal, item in detail["responses"].items():
            row = {
                **{
                    name: detail[name]
                    for name in ("submission_id", "fetch_id", "fetched_at_utc")
                },
                **{name: v.text(item.get(name)) for name in ("label", "export_label")},
                "form_id": detail["form_id"] or None,
                "response_ordinal": ordinal,
                "response_id": v.parse_id(item.get("id")),
                "entry_id": v.parse_id(item.get("entry_id")),
            }
            if row["response_id"]:
                yield item, row


def parse_responses_lenient(details, dates=v.DAY_FIRST_FORMATS, am_pm=True):
    rows = []
    for item, row in _iter_responses_with_ids(details):
        fields = {
            key: v.text(value) for key, value in item.items() if value is not None
        }
        nested_keys = {
            key for key, value in item.items() if isinstance(value, list | dict)
        }
        value_key = "value_text" if "value_text" in fields else "value"
        value_text = fields.get(value_key)
        parsed_fields = {
            "field_type": fields.get(
                "field_type" if item.get("field_type") else "type"
            ),
            "displayed": (
                bool(item["displayed"])
                if "displayed" in fields.keys() - nested_keys
                else None
            ),
            "value_text": value_text,
            "value_json": value_text if value_key in nested_keys else None,
            "multi_key": v.first_not_null(
                *map(fields.get, ("multi_key", "key", "field_key"))
            ),
            "value_numeric": v.decimal(
                fields.get("value_numeric", v.remove_commas(value_text))
            ),
            "value_date": (
                v.day(fields["value_date"], "Y-m-d")
                if "value_date" in fields
                else v.day(value_text, dates)
            ),
            "value_time": v.clock(fields.get("value_time", value_text), am_pm),
        }
        rows.append({**row, **parsed_fields})
    return rows


def parse_responses_strict(details):
    rows = []
    for item, row in _iter_responses_with_ids(details):
        field_type = v.text(item.get("type"))
        value_text = v.text(item.get("value"))
        parsed_fields = {
            "field_type": field_type,
            "displayed": bool(item.get("displayed")),
            "value_text": value_text,
            "value_json": v.text(item),
            "multi_key": v.text(item.get("multi_key")),
            "value_numeric": (
                v.decimal(value_text)
                if field_type in ("Decimal", "Calculation")
                else None
            ),
            "value_date": (
                v.day(value_text, v.MONTH_FIRST_OR_ISO_FORMATS)
                if field_type == "Date"
                else None
            ),
            "value_time": v.clock(value_text) if field_type == "Time" else None,
        }
        rows.append({**row, **parsed_fields})
    return rows
