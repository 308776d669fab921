"""A text log that is persisted on every write, so that a killed run still leaves a partial log."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passata.sources.files import read_log_folder
from passata.sources.warehouse import Warehouse

_METRICS_MARKER = "STEP "


class Journal:
    """Writes a new log file under ``logs`` in the output directory."""

    def __init__(self, tables: Warehouse):
        self._tables = tables
        self._path = f"{tables.new_path('logs')}.log"
        self._text = ""

    def write(self, *lines: str) -> None:
        """Append lines by rewriting the whole file, since object stores support neither append nor flush."""
        self._text += "".join(f"{line}\n" for line in lines)
        self._tables.files.write_text(self._path, self._text, overwrite=True)

    def as_log_file(self) -> DataFrame:
        """Read the persisted log as a single ``run_log_files`` row."""
        return read_log_folder(self._tables.spark, self._path)

    def figures(self, columns: Sequence[tuple[str, str]]) -> DataFrame:
        """Parse each :func:`format_metrics_line` entry into a row with the given names and types; missing metrics are null."""
        lines = self.as_log_file().select(
            F.explode(F.split("log_text", "\n")).alias("line")
        )
        metrics = F.str_to_map("line", F.lit(" "), F.lit("="))
        typed_columns = (
            metrics[name].cast(data_type).alias(name) for name, data_type in columns
        )
        return lines.filter(F.col("line").startswith(_METRICS_MARKER)).select(
            *typed_columns
        )


def format_time_line(marker: str) -> str:
    return f"{marker}{datetime.now(UTC):%d/%m/%Y %H:%M:%S}"


def format_metrics_line(metrics: Mapping[str, object]) -> str:
    """Format metrics as a ``key=value`` log line for :meth:`Journal.figures`. Values must not contain spaces."""
    formatted = {
        name: value.isoformat() if isinstance(value, datetime) else value
        for name, value in metrics.items()
    }
    return _METRICS_MARKER + " ".join(
        f"{name}={text}" for name, text in formatted.items() if text is not None
    )
