"""Data quality jobs that find incorrect or missing data in the drum and fact tables."""

from pyspark.sql import DataFrame, SparkSession

from passata.operators import drums, quality
from passata.operators.registry import DRUM_AREA
from passata.plans.fact_tables import read_staged_rows
from passata.plans.forms import resolve_forms
from passata.sources.warehouse import Warehouse


def drum_table_drift(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the drum table with staging and return the missing, stale and orphaned drums.

    A rebuild fixes missing and stale rows but never deletes. Orphans, whose repeat group was removed
    by a revision, therefore keep counting towards production until they are handled manually.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    headers, responses = read_staged_rows(
        warehouse, resolve_forms(warehouse, DRUM_AREA)
    )
    return quality.detect_drum_drift(
        drums.build_drum_rows(headers, responses),
        warehouse.read("staged_drums"),
        headers,
    )


def drum_weight_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tolerance_kg: float = 0.5
) -> DataFrame:
    """Find drums with inconsistent or non-positive weights, or with a duplicate barcode."""
    return quality.find_suspect_drums(
        Warehouse(spark, input_dir, output_dir).read("staged_drums"), tolerance_kg
    )


def unmapped_labels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find labels that map to no fact column, each with the known label it is likely a misspelling of."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    return quality.find_unmapped_labels(
        warehouse.read("staged_responses"), warehouse.read("form_registry")
    )
