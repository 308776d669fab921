"""Record loads in the run log and the control table.

RUNNING is written before a load and the final status after it, so the outcome is never recorded before the data.
A killed process leaves its status at RUNNING and its watermark unchanged, and is safe to rerun.
Both tables are append-only, so concurrent processes cannot cause write conflicts.
"""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import functions as F

from passata.concurrency import run_concurrently
from passata.errors import format_error
from passata.functions.text import truncate_message
from passata.functions.utc import collected_instant, timestamp_literal
from passata.operators.evaluation import create_single_row_df
from passata.operators.run_events import (
    MAX_ERROR_MESSAGE_LENGTH,
    FAILED,
    RUNNING,
    SUCCESS,
)
from passata.operators.watermarks import (
    WATERMARK_COL,
    compute_load_start,
    record_outcomes,
)
from passata.sources.schemas import RUN_COUNTERS
from passata.sources.warehouse import Warehouse


class RunTracker:
    """Writes a load's start and end events to the run log under a new run id. The loader sets counters and warnings."""

    def __init__(self, tables: Warehouse, process: str):
        self._tables, self.process = tables, process
        max_id_exprs = (F.zeroifnull(F.max(name)) for name in ("run_id", "event_id"))
        last_run_id, self._last_event = (
            tables.read("run_events").agg(*max_id_exprs).first()
        )
        self.run_id = _generate_id(last_run_id)
        self.counters = dict.fromkeys(RUN_COUNTERS, 0)
        self.warnings: list[str] = []

    def record_start(self) -> None:
        self._append(RUNNING, {}, "")

    def record_end(self, error: Exception | None) -> None:
        messages = [format_error(error), *self.warnings] if error else self.warnings
        self._append(FAILED if error else SUCCESS, self.counters, "; ".join(messages))

    def _append(self, status: str, counters: dict[str, int], message: str) -> None:
        self._last_event = _generate_id(self._last_event)
        event = create_single_row_df(
            self._tables.spark,
            event_id=F.lit(self._last_event).cast("bigint"),
            run_id=F.lit(self.run_id).cast("bigint"),
            process_name=F.lit(self.process),
            event_at_utc=F.current_timestamp(),
            status=F.lit(status),
            **{name: F.lit(counters.get(name)).cast("bigint") for name in RUN_COUNTERS},
            error_message=truncate_message(F.lit(message), MAX_ERROR_MESSAGE_LENGTH),
        )
        self._tables.append("run_events", event)


class ProcessControl:
    """Manages a process's status and watermark in the control table, creating its row if missing."""

    def __init__(self, tables: Warehouse, name: str, overlap: timedelta):
        self._tables, self._name = tables, name
        control_df = tables.read("process_control").filter(
            F.col("process_name") == name
        )
        stored_watermark = F.max(WATERMARK_COL)
        self.watermark, self.start = map(
            collected_instant,
            control_df.agg(
                stored_watermark, compute_load_start(stored_watermark, overlap)
            ).first(),
        )
        self._advance_to: datetime | None = None
        self._message = ""

    @property
    def watermark_after(self) -> datetime | None:
        return self._advance_to or self.watermark

    def finish(
        self,
        message: str,
        loaded_until: datetime | None,
        *upper_bounds: datetime | None,
    ) -> None:
        """Set the watermark to commit on success: ``loaded_until``, capped at the earliest of ``upper_bounds``."""
        self._message = message
        self._advance_to = loaded_until and min(
            filter(None, (loaded_until, *upper_bounds))
        )

    def record_start(self) -> None:
        self._update(
            RUNNING, f"Loading what was created after {self.start:%Y-%m-%dT%H:%M:%SZ}"
        )

    def record_end(self, error: Exception | None) -> None:
        if error:
            self._update(FAILED, format_error(error))
        else:
            self._update(SUCCESS, self._message, self._advance_to)

    def _update(
        self, status: str, message: str, advance_to: datetime | None = None
    ) -> None:
        outcome = create_single_row_df(
            self._tables.spark,
            process_name=F.lit(self._name),
            status=F.lit(status),
            message=F.lit(message),
            advance_to=timestamp_literal(advance_to),
        )
        self._tables.append(
            "process_control",
            record_outcomes(self._tables.read("process_control"), outcome),
        )


@contextmanager
def recording(
    tables: Warehouse, *records: RunTracker | ProcessControl
) -> Iterator[None]:
    """Record the start of the ``with`` block and its success or failure in each tracker."""

    def record_outcome(error: Exception | None) -> None:
        run_concurrently(
            tables.spark, *(partial(tracker.record_end, error) for tracker in records)
        )

    run_concurrently(tables.spark, *(tracker.record_start for tracker in records))
    try:
        yield
    except Exception as error:
        record_outcome(error)
        raise
    record_outcome(None)


def _generate_id(max_id: int) -> int:
    """Return an id greater than ``max_id``, using epoch microseconds to avoid collisions with concurrent runs."""
    return max(max_id + 1, time.time_ns() // 1000)
