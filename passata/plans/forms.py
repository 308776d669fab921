"""Resolve the forms a job processes, from explicit form ids or the form registry."""

from collections.abc import Sequence

from pyspark.sql import functions as F

from passata.errors import NoActiveFormsError
from passata.operators import registry
from passata.operators.evaluation import create_single_row_df
from passata.operators.registry import FormSet
from passata.sources.warehouse import Warehouse


def resolve_forms(
    tables: Warehouse, area: str | None = None, form_ids: Sequence[int] | None = None
) -> FormSet:
    """Return the forms in ``form_ids`` if given, otherwise the registered forms, optionally filtered by ``area``."""
    if form_ids is not None:
        unique_ids = sorted(set(map(int, form_ids)))
        return FormSet(
            create_single_row_df(
                tables.spark, form_id=F.explode(F.lit(unique_ids).cast("array<bigint>"))
            ),
            unique_ids,
        )
    registry_df = tables.read("form_registry")
    return FormSet.of(
        registry.filter_by_area(registry_df, area) if area else registry_df
    )


def require_active_forms(
    tables: Warehouse, process: str, area: str | None = None
) -> FormSet:
    """Return a process's active forms. Raise if there are none, which means the registry is misconfigured."""
    active_df = registry.filter_active_for_process(
        tables.read("form_registry"), process
    )
    forms = FormSet.of(registry.filter_by_area(active_df, area) if area else active_df)
    if forms.is_empty:
        raise NoActiveFormsError(f"the registry has no active form for {process}")
    return forms
