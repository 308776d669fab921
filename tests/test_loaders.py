"""End-to-end loader tests comparing returned and written data with the brute-force reference."""

from collections import Counter

from passata.plans import drum_loaders, loaders
from passata.plans.listings import incomplete_listings
from passata.plans.nightly import daily_factory_run, nightly_run_journal
from passata.plans.revisions import revised_submission_sync
from passata.sources.warehouse import Warehouse
from passata.streaming.monitoring import stream_open_runs
from tests.brute_force import loads, payloads, pivots
from tests.brute_force import values as v
from tests.support import assert_rows_equal, collect_rows, utc

MAX_TIMESTAMP = utc(9999, 1, 1)
LOADER_TABLES = (
    "submission_pages",
    "submission_details",
    "form_registry",
    "process_control",
    "intake_facts",
)


def apply_load(data, load):
    return {**{table: data[table] for table in LOADER_TABLES}, **load}


def count_merge_actions(rows):
    return Counter(row["merge_action"] for row in rows)


def assert_staged(warehouse, load):
    assert_rows_equal(
        warehouse.read("staged_submissions").drop("loaded_at_utc"),
        load["staged_submissions"],
    )
    assert_rows_equal(
        warehouse.read("staged_responses").drop("loaded_at_utc"),
        load["staged_responses"],
        ["value_json"],
    )


def assert_watermark(warehouse, process_name, watermark):
    (row,) = [
        row
        for row in collect_rows(warehouse.read("process_control"))
        if row["process_name"] == process_name
    ]
    assert (row["last_status"], row["last_created_after_utc"]) == ("SUCCESS", watermark)


def test_intake_incremental_load(spark, data, output):
    load = loads.simulate_watermark_load(data, "intake_etl")
    action_counts = Counter(
        (row["submission_id"], row["merge_action"]) for row in load["staged_responses"]
    )
    expected = [
        {
            **header,
            "responses_inserted": action_counts[header["submission_id"], "INSERT"],
            "responses_updated": action_counts[header["submission_id"], "UPDATE"],
            "new_watermark": load["watermark"],
        }
        for header in loads.changes(load["staged_submissions"])
    ]
    assert_rows_equal(
        loaders.intake_incremental_load(spark, data.folder, output), expected
    )
    warehouse = Warehouse(spark, data.folder, output)
    assert_staged(warehouse, load)
    assert_watermark(warehouse, "intake_etl", load["watermark"])
    max_lengths = {
        "field_type": 100,
        "label": 500,
        "export_label": 500,
        "multi_key": 200,
    }
    overlong = [
        {**row, "field_name": name, "field_length": len(row[name])}
        for row in load["fetched"]
        for name, max_length in max_lengths.items()
        if len(row[name] or "") > max_length
    ]
    assert_rows_equal(
        warehouse.read("overlong_fields").select(
            "response_id", "field_name", "field_length"
        ),
        overlong,
    )


def test_shift_report_incremental_load(spark, data, output):
    load = loads.simulate_watermark_load(
        data, "shift_report_etl", dates=v.MONTH_FIRST_FORMATS
    )
    result = loaders.shift_report_incremental_load(spark, data.folder, output)
    assert_rows_equal(result, loads.changes(load["staged_responses"]))
    assert_watermark(
        Warehouse(spark, data.folder, output), "shift_report_etl", load["watermark"]
    )


def expected_merge_counters(load):
    header_counts = count_merge_actions(load["staged_submissions"])
    response_counts = count_merge_actions(load["staged_responses"])
    return {
        "submissions_fetched": len(load["taken"]),
        "submissions_after_filter": header_counts["INSERT"] + header_counts["UPDATE"],
        "responses_fetched": len(load["fetched"]),
        "submissions_inserted": header_counts["INSERT"],
        "submissions_updated": header_counts["UPDATE"],
        "responses_inserted": response_counts["INSERT"],
        "responses_updated": response_counts["UPDATE"],
    }


def expected_drum_counters(load):
    action_counts = count_merge_actions(load["outcomes"])
    return {
        "submissions_fetched": len(load["taken"]),
        "submissions_after_filter": action_counts.total(),
        "submissions_inserted": action_counts["INSERT"],
        "submissions_updated": action_counts["UPDATE"],
        "submission_errors": action_counts["FAILED"],
        "responses_deleted": sum(
            outcome["responses_deleted"] for outcome in load["outcomes"]
        ),
        "responses_inserted": sum(
            outcome["responses_inserted"] for outcome in load["outcomes"]
        ),
    }


def test_intake_run_metrics(spark, data, output):
    load = loads.simulate_watermark_load(data, "intake_etl")
    expected = {
        "process_name": "intake_etl",
        "status": "SUCCESS",
        **expected_merge_counters(load),
    }
    result = loaders.intake_run_metrics(spark, data.folder, output)
    expected["run_id"] = result.first().run_id
    assert expected["run_id"] > max(event["run_id"] for event in data["run_events"])
    assert_rows_equal(result, [expected])
    events_df = (
        Warehouse(spark, data.folder, output)
        .read("run_events")
        .select("run_id", "status")
    )
    assert_rows_equal(
        events_df, [*data["run_events"], {**expected, "status": "RUNNING"}, expected]
    )


def test_intake_load_restart(spark, data, output):
    load = loads.simulate_watermark_load(data, "intake_etl")
    response_counts = Counter(row["submission_id"] for row in load["staged_responses"])
    expected = [
        {
            **header,
            "response_rows": response_counts[header["submission_id"]],
            "restart_action": "KEPT" if header["merge_action"] == "KEPT" else "UPDATE",
        }
        for header in load["staged_submissions"]
    ]
    assert_rows_equal(loaders.intake_load_restart(spark, data.folder, output), expected)
    warehouse = Warehouse(spark, data.folder, output)
    assert_staged(warehouse, load)
    assert_watermark(warehouse, "intake_etl", load["watermark"])
    last_run_id = max(event["run_id"] for event in data["run_events"])
    runs = v.groups(
        collect_rows(
            warehouse.read("run_events")
            .filter(f"run_id > {last_run_id}")
            .orderBy("event_id")
        ),
        "run_id",
    )
    assert [[event["status"] for event in run] for run in runs.values()] == [
        ["RUNNING"],
        ["RUNNING", "SUCCESS"],
    ]
    open_runs_df = stream_open_runs(spark, data.folder, output).filter(
        f"run_id > {last_run_id}"
    )
    assert open_runs_df.select("run_id", "superseded").collect() == [(min(runs), True)]


def test_global_watermark_load(spark, data, output):
    start = loads.subtract_hours(
        v.latest(row["created_at_utc"] for row in data["staged_submissions"]), 24
    )
    load = loads.simulate_all_listed_load(
        data, lambda created_at: created_at and created_at > start
    )
    detail_form_ids = {
        submission_id: detail["form_id"]
        for submission_id, detail in payloads.get_latest_details(data).items()
    }
    fetched_counts = Counter(row["submission_id"] for row in load["fetched"])
    expected = [
        {
            **header,
            "response_form_id": v.first_not_null(
                header["form_id"], detail_form_ids.get(header["submission_id"])
            ),
            "responses_fetched": fetched_counts[header["submission_id"]],
        }
        for header in loads.changes(load["staged_submissions"])
    ]
    assert_rows_equal(
        loaders.global_watermark_load(spark, data.folder, output), expected
    )
    warehouse = Warehouse(spark, data.folder, output)
    assert_staged(warehouse, load)
    facts = loads.upsert(
        data["intake_facts"],
        pivots.intake_facts(apply_load(data, load)),
        "submission_id",
    )
    assert_rows_equal(warehouse.read("intake_facts"), facts)


def test_window_backfill_load(spark, data, output):
    def in_window(created_at):
        return created_at and utc(2025, 1, 1) <= created_at <= utc(
            2025, 7, 1, 23, 59, 59
        )

    load = loads.simulate_all_listed_load(data, in_window)
    expected = [
        header
        for header in load["staged_submissions"]
        if in_window(header["created_at_utc"])
    ]
    assert_rows_equal(
        loaders.window_backfill_load(spark, data.folder, output), expected
    )
    warehouse = Warehouse(spark, data.folder, output)
    assert_staged(warehouse, load)
    assert_rows_equal(warehouse.read("process_control"), data["process_control"])
    rerun_df = loaders.window_backfill_load(spark, data.folder, output)
    assert_rows_equal(rerun_df, loads.expected_rerun_result(expected))
    assert_staged(Warehouse(spark, data.folder, output), load)


def test_per_form_watermark_load(spark, data, output):
    staged_by_form = v.groups(data["staged_submissions"], "form_id")
    watermarks = {
        form_id: v.latest(row["created_at_utc"] for row in staged_by_form[form_id])
        for form_id in loads.forms(data)
    }
    start_times = {
        form_id: loads.subtract_hours(watermark, 24)
        for form_id, watermark in watermarks.items()
    }
    listed = loads.get_requested_sightings(
        data, start_times, envelopes=(), no_match=False, size="matching_count"
    )
    batch = [
        row
        for row in listed
        if row["is_matching"]
        and loads.filter_created_after(
            [row], start_times[row["form_id"]] or utc(1, 1, 2)
        )
    ]
    load = loads.simulate_merge_load(data, batch, am_pm=False)
    fetched_counts = Counter(row["submission_id"] for row in load["fetched"])
    expected = [
        {
            **header,
            "created_after": start_times[header["form_id"]],
            "responses_fetched": fetched_counts[header["submission_id"]],
        }
        for header in loads.changes(load["staged_submissions"])
    ]
    assert_rows_equal(
        loaders.per_form_watermark_load(spark, data.folder, output), expected
    )
    assert_staged(Warehouse(spark, data.folder, output), load)


def test_drum_fill_incremental_load(spark, data, output):
    load = loads.simulate_drum_load(data, loads.start(data, "drum_fill_etl"))
    expected = [
        {**outcome, "new_watermark": load["watermark"]} for outcome in load["outcomes"]
    ]
    assert_rows_equal(
        drum_loaders.drum_fill_incremental_load(spark, data.folder, output), expected
    )
    warehouse = Warehouse(spark, data.folder, output)
    assert_staged(warehouse, load)
    assert_watermark(warehouse, "drum_fill_etl", load["watermark"])
    failed = [outcome for outcome in expected if outcome["merge_action"] == "FAILED"]
    assert_rows_equal(
        warehouse.read("quarantined_submissions").select("submission_id", "form_id"),
        failed,
    )


def test_drum_fill_day_overlap_load(spark, data):
    start = loads.start(data, "drum_fill_etl", hours=24)
    load = loads.simulate_drum_load(data, start)
    expected = {
        **expected_drum_counters(load),
        "created_after": start,
        "response_rows_after": len(load["staged_responses"]),
        "new_watermark": load["watermark"] or loads.watermark(data, "drum_fill_etl"),
    }
    assert_rows_equal(
        drum_loaders.drum_fill_day_overlap_load(spark, data.folder), [expected]
    )


def test_drum_fill_full_reload(spark, data):
    form_ids = loads.get_drum_forms(data)
    expected = [
        row
        for row in loads.simulate_drum_load(data, loads.DEFAULT_WATERMARK)[
            "staged_responses"
        ]
        if row["form_id"] in form_ids
    ]
    assert_rows_equal(drum_loaders.drum_fill_full_reload(spark, data.folder), expected)


def simulate_nightly_loads(data):
    intake = apply_load(data, loads.simulate_watermark_load(data, "intake_etl"))
    drum = apply_load(
        intake, loads.simulate_drum_load(intake, loads.start(data, "drum_fill_etl"))
    )
    return (
        intake,
        drum,
        apply_load(
            drum,
            loads.simulate_watermark_load(
                drum, "shift_report_etl", dates=v.MONTH_FIRST_FORMATS
            ),
        ),
    )


def test_daily_factory_run(spark, data, output):
    intake, drum, shift = simulate_nightly_loads(data)
    states = {
        "intake": intake,
        "drum_fill": drum,
        "shift_report": shift,
        "report": {**shift, "watermark": None},
    }
    expected = [
        {
            "step_no": step_no,
            "step_name": name,
            "step_status": "SUCCESS",
            "submission_rows": len(state["staged_submissions"]),
            "response_rows": len(state["staged_responses"]),
            "watermark": state["watermark"] or loads.watermark(data, f"{name}_etl"),
        }
        for step_no, (name, state) in enumerate(states.items(), start=1)
    ]
    assert_rows_equal(daily_factory_run(spark, data.folder, output), expected)
    warehouse = Warehouse(spark, data.folder, output)
    assert_staged(warehouse, shift)
    (status,) = collect_rows(warehouse.read("run_status"))
    assert {value for name, value in status.items() if name.endswith("_status")} == {
        "SUCCESS"
    }
    assert warehouse.read("factory_report_cells").count() == 36


def test_nightly_run_journal(spark, data):
    intake, drum, shift = simulate_nightly_loads(data)
    merge_defaults = {"responses_deleted": None, "submission_errors": None}
    reload_counters = expected_drum_counters(drum)
    reload_counters |= {
        "responses_fetched": reload_counters["responses_inserted"],
        "responses_updated": None,
    }
    steps = (
        ("intake", intake, expected_merge_counters(intake) | merge_defaults),
        ("drum_fill", drum, reload_counters),
        ("shift_report", shift, expected_merge_counters(shift) | merge_defaults),
    )
    expected = []
    for step_no, (name, load, counters) in enumerate(steps, start=1):
        watermark = load["watermark"] or loads.watermark(data, f"{name}_etl")
        expected.append(
            {"step_no": step_no, "step_name": name, "watermark": watermark, **counters}
        )
    assert_rows_equal(nightly_run_journal(spark, data.folder), expected)


def test_incomplete_listings(spark, data):
    def get_matching_ids(pages):
        return {
            row["submission_id"]
            for page in pages
            for row in page["sightings"]
            if row["is_matching"]
        } - {None, 0}

    flagged_pages = payloads.apply_page_cutoff(payloads.pages(data))
    expected = []
    covered_ids = get_matching_ids(page for page in flagged_pages if page["kept"])
    covered_ids |= {header["submission_id"] for header in data["staged_submissions"]}
    for pages in v.groups(
        sorted(flagged_pages, key=v.sort_key("page_no")), "listing_id"
    ).values():
        last_page = [
            {"page_no": 0, "stop_reason": None},
            *(page for page in pages if page["kept"]),
        ][-1]
        if last_page["stop_reason"] is None:
            cutoff = {
                "page_no": last_page["page_no"] + 1,
                "reason": "missing_page",
                "http_status": None,
            }
        elif last_page["stop_reason"] == "failed":
            reason = "bad_json" if last_page["http_status"] == 200 else "http_error"
            cutoff = {
                "page_no": last_page["page_no"],
                "reason": reason,
                "http_status": last_page["http_status"],
            }
        else:
            continue
        skipped_pages = [page for page in pages if page["page_no"] > cutoff["page_no"]]
        skipped_counts = {
            "stranded_pages": len(skipped_pages),
            "stranded_submissions": len(get_matching_ids(skipped_pages) - covered_ids),
        }
        expected.append({**pages[0], **cutoff, **skipped_counts})
    assert_rows_equal(incomplete_listings(spark, data.folder), expected)


def test_revised_submission_sync(spark, data, output):
    load_times = {
        header["submission_id"]: header["loaded_at_utc"] or utc(1, 1, 2)
        for header in data["staged_submissions"]
    }
    batch = [
        row
        for row in payloads.get_valid_details(data)
        if row["fetched_at_utc"] > load_times.get(row["submission_id"], MAX_TIMESTAMP)
    ]
    revised_ids = {detail["submission_id"] for detail in batch}
    drum_forms, shift_forms = (
        loads.forms(data, process_area=area) for area in ("DrumFill", "ShiftReport")
    )

    def parse_responses(detail):
        date_formats = (
            v.MONTH_FIRST_FORMATS
            if detail["form_id"] in shift_forms
            else v.DAY_FIRST_FORMATS
        )
        return (
            payloads.parse_responses_strict([detail])
            if detail["form_id"] in drum_forms
            else payloads.parse_responses_lenient([detail], date_formats)
        )

    revised = {
        "staged_submissions": batch,
        "staged_responses": [
            row for detail in batch for row in parse_responses(detail)
        ],
    }
    revised["intake_facts"] = pivots.intake_facts(
        {**revised, "form_registry": data["form_registry"]}
    )
    drum_headers = (detail for detail in batch if detail["form_id"] in drum_forms)
    revised["staged_drums"] = list(
        pivots.drums(drum_headers, revised["staged_responses"])
    )
    before, after = (
        {table: v.groups(dataset[table], "submission_id") for table in revised}
        for dataset in (data, revised)
    )

    def summarize_changes(submission_id):
        old_keys, new_keys = (
            {drum["multi_key"] for drum in state["staged_drums"][submission_id]}
            for state in (before, after)
        )
        weights = [
            drum["content_weight"] for drum in after["staged_drums"][submission_id]
        ]
        weights = [weight for weight in weights if weight is not None]
        return {
            "responses_deleted": len(before["staged_responses"][submission_id]),
            "responses_inserted": len(after["staged_responses"][submission_id]),
            "facts_deleted": len(before["intake_facts"][submission_id]),
            "drums_inserted": len(new_keys - old_keys),
            "drums_updated": len(new_keys & old_keys),
            "drums_deleted": len(old_keys - new_keys),
            "net_weight_kg": next(
                (
                    fact["weighbridge_net_weight_kg"]
                    for fact in after["intake_facts"][submission_id]
                ),
                None,
            ),
            "content_weight_kg": sum(weights) if weights else None,
        }

    result = revised_submission_sync(spark, data.folder, output)
    assert_rows_equal(
        result,
        [{**detail, **summarize_changes(detail["submission_id"])} for detail in batch],
    )
    assert revised_submission_sync(spark, data.folder, output).isEmpty()
    warehouse = Warehouse(spark, data.folder, output)
    for table, rows in revised.items():
        unchanged_rows = [
            row for row in data[table] if row["submission_id"] not in revised_ids
        ]
        assert_rows_equal(
            warehouse.read(table).drop("loaded_at_utc"),
            unchanged_rows + rows,
            ["value_json"],
        )
    assert_rows_equal(warehouse.read("process_control"), data["process_control"])
