"""Reference parser for run logs."""

import re
from datetime import datetime

from tests.brute_force import values as v

# Maps each step to its (start marker, success marker).
STEPS = {
    "intake": ("Running Intake ETL", "ETL completed successfully"),
    "drum_fill": ("Running Drum Fill ETL", "LOAD SUMMARY"),
    "shift_report": ("Running Shift Report ETL", "ETL completed successfully"),
    "email": ("Sending Daily Report", "Email sent successfully"),
}
UNPARSEABLE = object()


def _parse_marker_timestamp(lines, marker):
    raw_timestamp = next(
        filter(None, (line.partition(marker)[2] for line in lines)), None
    )
    if raw_timestamp is None:
        return None
    parts = re.split(f"[{v.WHITE_SPACE}]+", v.trim(raw_timestamp).partition(".")[0])
    if (
        len(parts) != 2
        or parts[1].count(":") != 2
        or not (v.day(parts[0], "d/m/Y") and v.clock(parts[1]))
    ):
        return UNPARSEABLE
    return datetime.fromisoformat(f"{v.day(parts[0], 'd/m/Y')}T{v.clock(parts[1])}Z")


def verdict(step, log_text, search_text):
    start_marker, success_marker = STEPS[step]
    return (
        ("SUCCESS" if success_marker in search_text else "FAILED")
        if start_marker in log_text
        else "NOT RUN"
    )


def parse_run_statuses(data):
    for row in data["run_log_files"]:
        if not row["file_path"].lower().endswith(".log"):
            continue
        text, lines = row["log_text"], re.split("[\r\n]", row["log_text"])
        timestamps = [
            _parse_marker_timestamp(lines, marker)
            for marker in ("START_TIME=", "END_TIME=")
        ]
        start, end = (None, None) if UNPARSEABLE in timestamps else timestamps
        succeeded = end and "Completed successfully" in text and "FAILED" not in text
        yield {
            **row,
            **{f"{step}_status": verdict(step, text, text) for step in STEPS},
            "log_file_name": row["file_path"].rpartition("/")[2],
            "run_started_at": start,
            "run_completed_at": end,
            "overall_status": "SUCCESS" if succeeded else "FAILED",
            "total_runtime_minutes": start
            and end
            and round((end - start).total_seconds() / 60, 2),
            "last_message": next(filter(None, map(v.trim, reversed(lines))), None),
        }
