"""Declared schemas of the tables that jobs read. Timestamps are UTC; times use the ``HH:mm:ss`` format."""

HEADER_COLUMNS = (
    "submission_id",
    "form_id",
    "submission_number",
    "submission_name",
    "created_at_utc",
    "revision",
    "status",
)
WIDE_HEADER_COLUMNS = (
    *HEADER_COLUMNS,
    "client_guid",
    "revised_at_utc",
    "department_id",
    "user_id",
    "raw_json",
)

RUN_COUNTERS = (
    "submissions_fetched",
    "submissions_after_filter",
    "responses_fetched",
    "submissions_inserted",
    "submissions_updated",
    "responses_inserted",
    "responses_updated",
)

# Tables populated upstream by the collector, the scheduler and the registry maintainers.
SOURCE_TABLES = {
    "submission_pages": """
        listing_id bigint, page_no int, requested_form_id bigint, fetched_at_utc timestamp,
        http_status int, body string""",
    "submission_details": """
        fetch_id bigint, submission_id bigint, fetched_at_utc timestamp, http_status int, body string""",
    "catalog_pages": "crawl_id bigint, url string, fetched_at_utc timestamp, http_status int, body string",
    "form_registry": "form_id bigint, process_area string, etl_process_name string, is_active boolean",
    "report_rows": """
        report_id bigint, row_no int, report_date date, section_name string, metric string,
        day_value string, wtd_value string, mtd_value string, ytd_value string""",
    "run_log_files": "file_path string, modified_at_utc timestamp, log_text string",
}

# Optional upstream tables. A missing table is read as empty.
OPTIONAL_TABLES = {
    "staff_roster": """
        roster_id bigint, work_date date, shift_name string, worker_id bigint, station string, hours_worked double""",
}

# Tables maintained by the jobs. They do not exist in a new installation.
MAINTAINED_TABLES = {
    "process_control": """
        process_name string, last_successful_run_utc timestamp, last_created_after_utc timestamp,
        last_status string, last_message string, updated_at_utc timestamp""",
    "run_events": f"""
        event_id bigint, run_id bigint, process_name string, event_at_utc timestamp, status string,
        {", ".join(f"{counter} bigint" for counter in RUN_COUNTERS)}, error_message string""",
    "staged_submissions": """
        submission_id bigint, client_guid string, form_id bigint, submission_number string,
        submission_name string, created_at_utc timestamp, revision boolean, revised_at_utc timestamp,
        department_id bigint, user_id bigint, status string, raw_json string, loaded_at_utc timestamp""",
    "staged_responses": """
        response_id bigint, submission_id bigint, form_id bigint, entry_id bigint, field_type string,
        label string, export_label string, displayed boolean, value_text string,
        value_numeric decimal(18,6), value_date date, value_time string, value_json string,
        loaded_at_utc timestamp, multi_key string, response_ordinal int""",
    "staged_drums": """
        submission_id bigint, multi_key string, form_id bigint, submission_number string,
        created_at_utc timestamp, status string, series_number string, start_date date,
        shift_time string, shift_start_time string, shift_supervisor string, quality_assistant string,
        drum_fillers string, drum_number double, barcode string, drum_type string,
        foil_bag_batch_number string, product_batch_number string, filling_time string,
        lid_seal_status string, packaging_weight double, content_weight double, gross_weight double,
        comment_text string, loaded_at_utc timestamp""",
    "intake_facts": """
        submission_id bigint, form_id bigint, submission_number string, submission_name string,
        created_at_utc timestamp, intake_date date, intake_time string, load_number string,
        grower_name string, farm_name string, weighbridge_net_weight_kg double,
        rotten_damaged_weight_kg double, rotten_damaged_pct double, good_quality_brix double,
        good_quality_ph double, usd_total_value double, price_per_kg double""",
    "page_summaries": """
        listing_id bigint, page_no int, envelope string, entry_count bigint, matching_count bigint,
        latest_created_at timestamp""",
    "run_status": """
        file_path string, log_file_name string, run_started_at timestamp, run_completed_at timestamp,
        overall_status string, intake_status string, drum_fill_status string, shift_report_status string,
        email_status string, total_runtime_minutes double, last_message string""",
}

# Maintained tables with immutable rows. In process_control, the latest row per process is the current one.
APPEND_ONLY_TABLES = ("process_control", "run_events", "page_summaries", "run_status")

TABLES = {**SOURCE_TABLES, **OPTIONAL_TABLES, **MAINTAINED_TABLES}
