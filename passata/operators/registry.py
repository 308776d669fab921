"""Select forms using the registry, which may contain duplicate or conflicting rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passata.operators.joins import semi_join

INTAKE_AREA = "Intake"
DRUM_AREA = "DrumFill"
SHIFT_AREA = "ShiftReport"
INTAKE_PROCESS = "intake_etl"
DRUM_PROCESS = "drum_fill_etl"
SHIFT_PROCESS = "shift_report_etl"

MAX_LISTED_FORMS = 5000


@dataclass(frozen=True)
class FormSet:
    """A set of forms used to filter large tables.

    A short list of IDs becomes a predicate that is pushed down to the scan to prune row groups and
    partitions. Larger sets stay distributed and are applied with a semi join.
    """

    rows: DataFrame
    ids: Sequence[int] | None

    @classmethod
    def of(cls, registry_df: DataFrame, max_listed: int = MAX_LISTED_FORMS) -> Self:
        """Build a set from registry rows, keeping the IDs on the driver if there are at most ``max_listed`` rows."""
        collected_rows = registry_df.select("form_id").take(max_listed + 1)
        return cls(
            registry_df,
            (
                sorted({row.form_id for row in collected_rows})
                if len(collected_rows) <= max_listed
                else None
            ),
        )

    @property
    def is_empty(self) -> bool:
        return self.ids is not None and not self.ids

    def filter(self, table: DataFrame, column: str = "form_id") -> DataFrame:
        """Return the rows of ``table`` whose ``column`` is a form ID in this set."""
        if self.ids is None:
            return semi_join(
                table, self.rows.select(F.col("form_id").alias(column)), column
            ).select(table.columns)
        return table.filter(
            f"{column} IN ({', '.join(map(str, self.ids))})" if self.ids else "false"
        )


def filter_by_area(registry: DataFrame, *areas: str) -> DataFrame:
    """Return the registry rows for the given process areas, including inactive rows."""
    return registry.filter(F.col("process_area").isin(*areas))


def filter_active_for_process(registry: DataFrame, process: str) -> DataFrame:
    """Return the active registry rows for an ETL process."""
    return registry.filter(F.col("is_active") & (F.col("etl_process_name") == process))


def get_active_process_forms(registry: DataFrame) -> DataFrame:
    """Return the distinct (``process_name``, ``form_id``) pairs with at least one active registry row."""
    active_df = registry.filter(
        F.col("is_active") & F.col("etl_process_name").isNotNull()
    )
    return active_df.select(
        F.col("etl_process_name").alias("process_name"), "form_id"
    ).distinct()
