"""Test the CLI and the maintenance jobs."""

import os
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from urllib.parse import quote

import pytest

from passata.cli import build_parser, main
from passata.errors import JobError
from passata.jobs import discover_jobs
from passata.plans import maintenance
from passata.plans.fact_tables import refresh_all_facts
from passata.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, collect_rows, utc


def parse_options(command):
    return vars(build_parser().parse_args([*command.split(), "--input", "in"]))


def test_options_are_parsed_to_job_parameter_types():
    intake = parse_options(
        "intake_incremental_load --overlap 1.5 --hold-for-retries --post-load changed_facts"
    )
    assert (intake["overlap"], intake["hold_for_retries"]) == (
        timedelta(minutes=90),
        True,
    )
    assert intake["post_load"] is refresh_all_facts
    backfill = parse_options(
        "window_backfill_load --form-ids 3 4 --created-until 2025-02-01T00:00:00Z --post-load none"
    )
    assert (backfill["form_ids"], backfill["created_until"], backfill["post_load"]) == (
        [3, 4],
        utc(2025, 2, 1),
        None,
    )
    assert parse_options("daily_intake_report --report-date 2026-03-01")[
        "report_date"
    ] == date(2026, 3, 1)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []


def test_report_date_defaults_to_yesterday(spark, small, output):
    run_dates = {datetime.now(UTC).date()}
    assert (
        main(
            [
                "daily_intake_report",
                "--input",
                small.folder,
                "--output",
                output,
                "--save-as",
                "day",
            ]
        )
        == 0
    )
    run_dates.add(datetime.now(UTC).date())
    (row,) = collect_rows(Warehouse(spark, small.folder, output).read("results/day"))
    assert row["report_date"] + timedelta(days=1) in run_dates


@pytest.mark.parametrize(
    "job", ["daily_factory_run", "drum_fill_day_overlap_load", "stream_run_status"]
)
def test_failed_job_returns_nonzero_exit_code(spark, landing, output, job):
    landing.land(form_registry=[], submission_pages=[], submission_details=[])
    assert main([job, "--input", landing.folder, "--output", output]) == 1


def test_stream_respects_files_per_batch_option(spark, small, landing, output):
    for offset in range(2):
        landing.land(run_log_files=small["run_log_files"][offset::2])
    assert (
        main(
            [
                "stream_run_status",
                "--input",
                landing.folder,
                "--output",
                output,
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert len(os.listdir(Path(output, "run_status"))) == 2


def write_api_response(path, body):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(body, encoding="utf-8")
    os.utime(path, (utc(2026, 3, 16).timestamp(),) * 2)


def test_import_parses_columns_from_response_file_paths(spark, landing, tmp_path):
    url = "https://forms.example/forms/?cursor=a+b c%2Fd"
    response_dir = tmp_path / "answers"
    write_api_response(
        response_dir / "crawl_id=7" / f"url={quote(url, safe='')}.json",
        '{\n "results": ["é"]\n}',
    )
    write_api_response(
        response_dir / "crawl_id=8" / "http_status=503" / "url=x.json", "busy"
    )
    maintenance.import_answer_files(
        spark, landing.folder, table="catalog_pages", answer_dir=str(response_dir)
    )
    expected = [
        {
            "crawl_id": 7,
            "url": url,
            "http_status": 200,
            "body": '{\n "results": ["é"]\n}',
        },
        {"crawl_id": 8, "url": "x", "http_status": 503, "body": "busy"},
    ]
    imported_df = Warehouse(spark, landing.folder).read("catalog_pages")
    assert_rows_equal(
        imported_df, [{**row, "fetched_at_utc": utc(2026, 3, 16)} for row in expected]
    )


def test_import_fails_without_writing_when_path_is_missing_a_key(
    spark, landing, tmp_path
):
    write_api_response(tmp_path / "answers" / "fetch_id=1.json", "{}")
    with pytest.raises(JobError, match="'submission_id': None"):
        maintenance.import_answer_files(
            spark,
            landing.folder,
            table="submission_details",
            answer_dir=str(tmp_path / "answers"),
        )
    assert os.listdir(landing.folder) == []


def test_export_preserves_all_rows(spark, small, output):
    maintenance.export_table(spark, small.folder, output, table="staged_responses")
    (export_path,) = Path(output, "exports", "staged_responses_parquet").iterdir()
    assert_rows_equal(spark.read.parquet(str(export_path)), small["staged_responses"])
