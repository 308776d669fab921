"""Discover the jobs exposed by the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from passata import plans, streaming

_JOB_PARAMETERS = ["spark", "input_dir", "output_dir"]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name.

    A job is a public function in ``plans`` or ``streaming`` whose first three parameters are
    ``spark``, ``input_dir`` and ``output_dir``.
    """
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    not name.startswith("_")
                    and list(inspect.signature(function).parameters)[:3]
                    == _JOB_PARAMETERS
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))
