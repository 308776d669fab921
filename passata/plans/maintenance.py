"""Maintenance jobs that import files into the landing tables and export warehouse tables."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from passata.errors import JobError
from passata.scratch import materialize
from passata.sinks import exports
from passata.sources.files import read_payload_files
from passata.sources.warehouse import Warehouse


def import_answer_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    table: Literal["submission_pages", "submission_details", "catalog_pages"],
    answer_dir: str,
) -> DataFrame:
    """Append a collector's raw JSON payload files to a landing table in the input directory.

    Re-importing a file is safe because downstream jobs deduplicate repeated payloads.
    """
    payloads = materialize(read_payload_files(spark, answer_dir, table))
    keys = payloads.drop("body")
    if invalid_row := keys.exceptAll(keys.dropna()).first():
        raise JobError(
            f"a file's path lacks some of the columns of {table}: {invalid_row.asDict()}"
        )
    payloads.write.parquet(
        Warehouse(spark, input_dir, output_dir).input_path(table), mode="append"
    )
    return keys


def export_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    table: str,
    file_format: Literal["parquet", "csv", "json"] = "parquet",
) -> DataFrame:
    """Export a table's current snapshot to a single directory under ``exports`` for external tools."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    export_fn = {
        "parquet": exports.export_parquet,
        "csv": exports.export_csv,
        "json": exports.export_json,
    }[file_format]
    export_fn(warehouse, table, warehouse.read(table))
    return warehouse.read(table)
