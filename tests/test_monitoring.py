"""Tests comparing the run log jobs with the brute-force reference."""

import os
from collections import Counter

import pytest

from passata.errors import NoLogFileError
from passata.plans import monitoring as jobs
from passata.sources.warehouse import Warehouse
from tests.brute_force import logs
from tests.brute_force import values as v
from tests.support import assert_rows_equal, collect_rows, utc


def test_run_status_history(spark, data):
    assert_rows_equal(
        jobs.run_status_history(spark, data.folder), logs.parse_run_statuses(data)
    )


def test_latest_run_status_load_appends(spark, data, output):
    latest_status = max(
        logs.parse_run_statuses(data), key=v.sort_key("modified_at_utc", "file_path")
    )
    for _ in range(2):
        assert_rows_equal(
            jobs.latest_run_status_load(spark, data.folder, output), [latest_status]
        )
    assert_rows_equal(
        Warehouse(spark, data.folder, output).read("run_status"), [latest_status] * 2
    )


def test_latest_run_status_load_raises_without_log_file(spark, landing, output):
    landing.land(
        run_log_files=[
            {
                "file_path": "notes.txt",
                "modified_at_utc": utc(2026, 3, 1),
                "log_text": "",
            }
        ]
    )
    with pytest.raises(NoLogFileError):
        jobs.latest_run_status_load(spark, landing.folder, output)
    assert not os.path.exists(output)


def test_reads_logs_from_text_file_directory(spark, landing, tmp_path):
    # The logs are synthetic and include an invalid UTF-8 byte.
    lines = [
        b"START_TIME=14/03/2026  9:05:01.23",
        b"\xff",
        b"Completed successfully",
        b"END_TIME=14/03/2026 9:20:31",
    ]
    files = {
        "old.log": b"FAILED",
        "new.LOG": b"\r\n".join(lines),
        "newest.txt": b"not a log",
    }
    (tmp_path / "logs" / "site").mkdir(parents=True)
    for mtime_offset, (name, content) in enumerate(files.items()):
        (tmp_path / "logs" / "site" / name).write_bytes(content)
        os.utime(
            tmp_path / "logs" / "site" / name, (1e9 + mtime_offset, 1e9 + mtime_offset)
        )
    (row,) = collect_rows(
        jobs.latest_run_status_load(
            spark, landing.folder, log_dir=str(tmp_path / "logs")
        )
    )
    assert (
        row["log_file_name"],
        row["overall_status"],
        row["total_runtime_minutes"],
    ) == ("new.LOG", "SUCCESS", 15.5)

    (tmp_path / "logs" / "site" / "empty.log").touch()
    (tmp_path / "logs" / "empty.txt").touch()
    (row,) = collect_rows(
        jobs.latest_run_status_load(
            spark, landing.folder, log_dir=str(tmp_path / "logs")
        )
    )
    assert (row["log_file_name"], row["overall_status"]) == ("empty.log", "FAILED")
    assert (
        jobs.run_status_history(
            spark, landing.folder, log_dir=str(tmp_path / "logs")
        ).count()
        == 3
    )


def test_run_step_sections(spark, data):
    expected = []
    for log in logs.parse_run_statuses(data):
        for step, (marker, _) in logs.STEPS.items():
            section = log["log_text"].partition(marker)[2]
            for end_marker, _ in logs.STEPS.values():
                section = section.partition(end_marker)[0]
            file_status = log[f"{step}_status"]
            section_status = logs.verdict(step, log["log_text"], section)
            is_masked = (file_status, section_status) == ("SUCCESS", "FAILED")
            expected.append(
                {
                    **log,
                    "step_name": step,
                    "section_status": section_status,
                    "file_status": file_status,
                    "masked": is_masked,
                }
            )
    assert_rows_equal(jobs.run_step_sections(spark, data.folder), expected)


def test_step_status_counts(spark, data):
    logs_with_month = (
        {**log, "month": log["modified_at_utc"].date().replace(day=1)}
        for log in logs.parse_run_statuses(data)
    )
    expected = [
        {
            "run_month": month,
            "step_name": step,
            "step_status": status,
            "file_count": count,
            "share": count / len(files),
        }
        for month, files in v.groups(logs_with_month, "month").items()
        for step in (*logs.STEPS, "overall")
        for status, count in Counter(log[f"{step}_status"] for log in files).items()
    ]
    assert_rows_equal(jobs.step_status_counts(spark, data.folder), expected)
