"""Export results to plain directories for users and tools that cannot resolve a table's current version."""

import logging

from pyspark.sql import DataFrame

from passata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# RFC 4180: escape quotes by doubling and treat backslashes as literal. Also disable Spark's default whitespace trimming.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_parquet(tables: Warehouse, name: str, rows: DataFrame) -> str:
    """Write Parquet files to a new directory and return its path."""
    return _write_export(tables, name, rows, "parquet")


def export_json(tables: Warehouse, name: str, rows: DataFrame) -> str:
    """Write UTF-8 JSON Lines, including null fields, to a new directory and return its path."""
    return _write_export(tables, name, rows, "json", ignoreNullFields=False)


def export_csv(tables: Warehouse, name: str, rows: DataFrame) -> str:
    """Write CSV files, each with a header, to a new directory and return its path."""
    return _write_export(tables, name, rows, "csv", **CSV_OPTIONS)


def _write_export(
    tables: Warehouse,
    name: str,
    rows: DataFrame,
    file_format: str,
    **options: str | bool,
) -> str:
    export_dir = tables.new_path(f"exports/{name}_{file_format}")
    rows.write.save(export_dir, file_format, **options)
    log.info("saved %s", export_dir)
    return export_dir
