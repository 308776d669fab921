"""Refresh the drum and fact tables from staging, either standalone or as a post-load hook.

Every refresh accepts ``only``: the distinct submission ids to rebuild, or a :class:`StagedBatch` if their
rows have already been selected. If it is omitted, all submissions are rebuilt.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from passata.operators import drums, facts, registry
from passata.operators.joins import KeyBounds, anti_join, prune_to_batch_keys
from passata.operators.merge import with_load_time
from passata.operators.registry import DRUM_AREA, INTAKE_AREA, SHIFT_AREA, FormSet
from passata.operators.responses import TYPED_COLUMNS
from passata.plans.forms import resolve_forms
from passata.scratch import materialize
from passata.sinks.upserts import Merged, reload_into, upsert_into
from passata.sources.schemas import HEADER_COLUMNS
from passata.sources.warehouse import Warehouse

# Called by a loader after it writes, with the warehouse and the ids of the changed submissions.
PostLoadHook = Callable[[Warehouse, DataFrame], object]

_ANSWER_COLUMNS = (
    *facts.FIELD_KEY,
    "form_id",
    "response_id",
    "field_type",
    "value_text",
    *TYPED_COLUMNS,
)


@dataclass(frozen=True)
class StagedBatch:
    """The staged headers for a batch of submissions, and a superset of their responses."""

    headers: DataFrame
    responses: DataFrame


SubmissionSelection = DataFrame | StagedBatch | None


def read_staged_rows(
    tables: Warehouse, forms: FormSet, only: SubmissionSelection = None
) -> tuple[DataFrame, DataFrame]:
    """Return the given forms' staged headers, and their responses pruned to approximately the same ids."""
    batch = _resolve_staged_batch(tables, only)
    return forms.filter(batch.headers), forms.filter(batch.responses)


def build_intake_facts(
    tables: Warehouse, only: SubmissionSelection = None
) -> DataFrame:
    """Materialize one fact row per staged intake submission, using its responses regardless of their form id."""
    batch = _resolve_staged_batch(tables, only)
    headers = resolve_forms(tables, INTAKE_AREA).filter(batch.headers)
    return materialize(facts.intake_facts(headers, batch.responses))


def build_drums(
    tables: Warehouse,
    only: SubmissionSelection = None,
    form_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Materialize one row per staged drum and add a load timestamp."""
    forms = resolve_forms(tables, DRUM_AREA, form_ids)
    return with_load_time(
        materialize(drums.build_drum_rows(*read_staged_rows(tables, forms, only)))
    )


def refresh_intake_facts(tables: Warehouse, only: SubmissionSelection = None) -> Merged:
    """Upsert one fact row per staged intake submission."""
    return upsert_into(
        tables, "intake_facts", build_intake_facts(tables, only), ["submission_id"]
    )


def refresh_drums(
    tables: Warehouse,
    only: SubmissionSelection = None,
    form_ids: Sequence[int] | None = None,
) -> Merged:
    """Upsert one row per staged drum. Drums whose repeat group was removed are not deleted."""
    return upsert_into(
        tables, "staged_drums", build_drums(tables, only, form_ids), drums.DRUM_KEY
    )


def refresh_shift_facts(tables: Warehouse, only: SubmissionSelection = None) -> Merged:
    """Upsert one fact row per staged shift report or manager's report."""
    fact_rows = materialize(
        facts.shift_facts(
            *read_staged_rows(tables, resolve_forms(tables, SHIFT_AREA), only)
        )
    )
    return upsert_into(tables, "shift_facts", fact_rows, ["submission_id"])


def refresh_field_facts(tables: Warehouse, only: SubmissionSelection = None) -> Merged:
    """Reload the latest responses for registered forms that have no dedicated fact table."""
    forms = tables.read("form_registry")
    other_forms = anti_join(
        forms,
        registry.filter_by_area(forms, INTAKE_AREA, DRUM_AREA, SHIFT_AREA),
        "form_id",
    )
    batch = _resolve_staged_batch(tables, only)
    headers = FormSet.of(other_forms).filter(batch.headers)
    submission_ids = materialize(headers.select("submission_id"))
    fact_rows = facts.field_facts(
        headers, prune_to_batch_keys(batch.responses, submission_ids, "submission_id")
    )
    return reload_into(
        tables, "field_facts", fact_rows, submission_ids, facts.FIELD_KEY
    )


def refresh_all_facts(tables: Warehouse, only: DataFrame | None = None) -> list[Merged]:
    """Refresh all fact tables and publish them atomically."""
    steps = (
        refresh_intake_facts,
        refresh_drums,
        refresh_shift_facts,
        refresh_field_facts,
    )
    batch = (
        None
        if only is None
        else _resolve_staged_batch(tables, materialize(only), shared=True)
    )
    return tables.publish_together(*(partial(step, tables, batch) for step in steps))


def rebuild_intake_facts(tables: Warehouse, _changed: DataFrame) -> Merged:
    """Rebuild all intake facts as a post-load hook, including those that were stale before the load."""
    return refresh_intake_facts(tables)


POST_LOAD_STEPS: dict[str, PostLoadHook | None] = {
    "none": None,
    "changed_intake_facts": refresh_intake_facts,
    "changed_drums": refresh_drums,
    "changed_shift_facts": refresh_shift_facts,
    "changed_facts": refresh_all_facts,
    "all_intake_facts": rebuild_intake_facts,
}


def _resolve_staged_batch(
    tables: Warehouse, only: SubmissionSelection, shared: bool = False
) -> StagedBatch:
    """Return the staged rows to build from, materializing them once if ``shared`` by several refreshes.

    If there are too many ids to broadcast, responses cannot be filtered exactly, so materializing saves no I/O.
    """
    if isinstance(only, StagedBatch):
        return only
    if only is None:
        return StagedBatch(
            tables.read("staged_submissions"), tables.read("staged_responses")
        )
    bounds = KeyBounds.of(only, "submission_id")
    headers = _read_headers(tables, only, bounds)
    responses = _read_pruned_responses(tables, only, bounds)
    if shared and bounds.fits_broadcast:
        return StagedBatch(
            materialize(headers.select(*HEADER_COLUMNS)),
            materialize(responses.select(*_ANSWER_COLUMNS)),
        )
    return StagedBatch(headers, responses)


def _read_headers(tables: Warehouse, only: DataFrame, bounds: KeyBounds) -> DataFrame:
    headers = prune_to_batch_keys(
        tables.read("staged_submissions"), only, "submission_id", bounds=bounds
    )
    return (
        headers
        if bounds.fits_broadcast
        else headers.join(only, "submission_id", "left_semi")
    )


def _read_pruned_responses(
    tables: Warehouse, only: DataFrame, bounds: KeyBounds
) -> DataFrame:
    """Read a superset of the batch's responses. Extra rows are harmless, as facts are built only for its headers."""
    return prune_to_batch_keys(
        tables.read("staged_responses"), only, "submission_id", bounds=bounds
    )
