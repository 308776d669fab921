"""Jobs that profile payloads, forms and deliveries to help tune the loaders and reports."""

from pyspark.sql import DataFrame, SparkSession

from passata.operators import aliases, profiles
from passata.scratch import materialize
from passata.sinks.exports import export_json
from passata.sources.details import get_current_details
from passata.sources.warehouse import Warehouse


def payload_structure_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the containers, keys and repeat groups of each current detail, and export the result as JSON."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    profile = materialize(
        profiles.payload_structure(
            get_current_details(warehouse.read("submission_details"))
        )
    )
    export_json(warehouse, "payload_structure", profile)
    return profile


def label_frequency(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the occurrences of each label per form, overall and within repeat groups."""
    return profiles.count_labels(_read_staged_responses(spark, input_dir, output_dir))


def repeat_group_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each staged submission's header rows, repeated rows and naturally sorted group keys."""
    return profiles.profile_repeat_groups(
        _read_staged_responses(spark, input_dir, output_dir)
    )


def date_order_conflicts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find date strings that the loaders parse differently, such as day-first versus month-first."""
    return profiles.find_date_conflicts(
        _read_staged_responses(spark, input_dir, output_dir)
    )


def value_parse_failures(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the values that fail lenient and strict parsing, per form and typed field."""
    return profiles.count_parse_failures(
        _read_staged_responses(spark, input_dir, output_dir)
    )


def label_alias_groups(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_length: int = aliases.MIN_LABEL_LENGTH
) -> DataFrame:
    """Map misspelt labels to their canonical label, as candidate aliases for the pivots."""
    return aliases.group_label_aliases(
        _read_staged_responses(spark, input_dir, output_dir), min_length
    )


def approx_field_cardinality(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each field's cardinality, to distinguish choice lists from free text and IDs."""
    return profiles.estimate_field_cardinality(
        _read_staged_responses(spark, input_dir, output_dir)
    )


def approx_load_delay_quantiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate quantiles of the delay from creation to staging per form, to size the watermark overlap."""
    return profiles.profile_load_delays(
        Warehouse(spark, input_dir, output_dir).read("staged_submissions")
    )


def approx_intake_quantiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the monthly distribution of weight, rot, brix and pH, to tune the exception thresholds."""
    return profiles.profile_intake_distribution(
        Warehouse(spark, input_dir, output_dir).read("intake_facts")
    )


def _read_staged_responses(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> DataFrame:
    return Warehouse(spark, input_dir, output_dir).read("staged_responses")
