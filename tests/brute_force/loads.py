"""Reference merges and end-to-end loads. ``data`` is a dataset or a dict of tables from a previous load."""

from collections import defaultdict
from datetime import timedelta

from tests.brute_force import payloads
from tests.brute_force import values as v
from tests.support import utc

DEFAULT_WATERMARK = utc(2025, 1, 1)


def upsert(target, source, *key_columns):
    """Return the target rows after upserting the source. Columns missing from both rows read as null."""
    existing = v.groups(target, *key_columns)
    incoming = v.groups(source, *key_columns)
    unchanged = [
        {**row, "merge_action": "KEPT"}
        for key, rows in existing.items()
        if key not in incoming
        for row in rows
    ]
    changed = [
        {
            **existing.get(key, [{}])[0],
            **row,
            "merge_action": "UPDATE" if key in existing else "INSERT",
        }
        for key, (row,) in incoming.items()
    ]
    return [defaultdict(type(None), row) for row in unchanged + changed]


def changes(merged):
    return [row for row in merged if row["merge_action"] != "KEPT"]


def expected_rerun_result(merged):
    """Return the expected result of merging the same source again: inserts become updates."""
    return [
        row | {"merge_action": row["merge_action"].replace("INSERT", "UPDATE")}
        for row in merged
    ]


def reload_responses(responses, details):
    reloaded_ids = {detail["submission_id"] for detail in details}
    unchanged = [
        {**row, "reloaded": False, "fetch_id": None}
        for row in responses
        if row["submission_id"] not in reloaded_ids
    ]
    return unchanged + [
        {**row, "reloaded": True} for row in payloads.parse_responses_strict(details)
    ]


def deduplicate_responses(responses):
    return list(
        v.max_row_per_key(
            responses, "response_id", "submission_id", "response_ordinal"
        ).values()
    )


def subtract_hours(timestamp, hours):
    return timestamp and (timestamp - timedelta(hours=hours)).replace(microsecond=0)


def watermark(data, process):
    return v.latest(
        row["last_created_after_utc"]
        for row in data["process_control"]
        if row["process_name"] == process
    )


def start(data, process, hours=6):
    return subtract_hours(watermark(data, process), hours) or DEFAULT_WATERMARK


def forms(data, **filters):
    return {
        row["form_id"]
        for row in data["form_registry"]
        if filters.items() <= row.items()
    }


def get_active_process_forms(data):
    process_names = {
        row["etl_process_name"] for row in data["form_registry"] if row["is_active"]
    } - {None}
    return {
        name: forms(data, etl_process_name=name, is_active=True)
        for name in process_names
    }


def filter_created_after(entries, cutoff):
    return [
        entry
        for entry in entries
        if entry["created_at_utc"] and entry["created_at_utc"] > cutoff
    ]


def get_requested_sightings(
    data, form_ids, envelopes=("items", "submissions"), **cutoff_options
):
    entries = payloads.sightings(
        payloads.apply_page_cutoff(payloads.pages(data, envelopes), **cutoff_options)
    )
    return [entry for entry in entries if entry["requested_form_id"] in form_ids]


def simulate_merge_load(data, taken, prefer_list_form_id=False, **parse_options):
    batch = payloads.get_last_sighting_per_submission(taken)
    latest_details = payloads.get_latest_details(data)
    details = []
    for submission_id in batch.keys() & latest_details.keys():
        list_form = batch[submission_id]["form_id"]
        detail_form = latest_details[submission_id]["form_id"]
        details.append(
            {
                **latest_details[submission_id],
                "form_id": (
                    v.first_not_null(list_form, detail_form)
                    if prefer_list_form_id
                    else detail_form or list_form
                ),
            }
        )
    responses = [
        row
        for row in payloads.parse_responses_lenient(details, **parse_options)
        if row["form_id"]
    ]
    return {
        "taken": taken,
        "fetched": responses,
        "staged_submissions": upsert(
            data["staged_submissions"], batch.values(), "submission_id"
        ),
        "staged_responses": upsert(
            data["staged_responses"], deduplicate_responses(responses), "response_id"
        ),
        "watermark": (
            v.latest(row["created_at_utc"] for row in taken + details)
            if batch
            else None
        ),
    }


def simulate_watermark_load(data, process, **options):
    entries = get_requested_sightings(
        data, forms(data, etl_process_name=process, is_active=True)
    )
    return simulate_merge_load(
        data,
        [
            row
            for row in filter_created_after(entries, start(data, process))
            if row["is_matching"]
        ],
        **options
    )


def simulate_all_listed_load(data, predicate):
    latest = payloads.get_last_sighting_per_submission(
        get_requested_sightings(data, forms(data), envelopes=(), no_match=False)
    ).values()
    return simulate_merge_load(
        data,
        [
            payloads.with_defaults(row)
            for row in latest
            if predicate(row["created_at_utc"])
        ],
        True,
    )


def get_drum_forms(data):
    return forms(
        data, etl_process_name="drum_fill_etl", process_area="DrumFill", is_active=True
    )


def simulate_drum_load(data, created_after):
    entries = filter_created_after(
        get_requested_sightings(data, get_drum_forms(data), no_match=False),
        created_after,
    )
    selected = [
        entry for entry in entries if entry["is_matching"] and entry["submission_id"]
    ]
    batch = payloads.get_last_sighting_per_submission(selected)
    details = [
        detail
        for submission_id, detail in payloads.get_latest_details(data).items()
        if submission_id in batch
    ]
    valid_details = [detail for detail in details if detail["reason"] is None]
    headers = upsert(data["staged_submissions"], valid_details, "submission_id")
    actions = {row["submission_id"]: row["merge_action"] for row in changes(headers)}
    existing, incoming = (
        v.groups(rows, "submission_id")
        for rows in (
            data["staged_responses"],
            payloads.parse_responses_strict(valid_details),
        )
    )
    outcomes = [
        {
            **entry,
            "merge_action": actions.get(submission_id, "FAILED"),
            "responses_deleted": (
                len(existing[submission_id]) if submission_id in actions else 0
            ),
            "responses_inserted": len(incoming[submission_id]),
        }
        for submission_id, entry in batch.items()
    ]
    return {
        "taken": selected,
        "outcomes": outcomes,
        "staged_submissions": headers,
        "staged_responses": reload_responses(data["staged_responses"], valid_details),
        "watermark": v.latest(row["created_at_utc"] for row in selected + details),
    }
