"""Run any job from a shell or a scheduler. A job's keyword parameters are its options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime, timedelta
from types import NoneType, UnionType

from passata.errors import JobError
from passata.jobs import discover_jobs
from passata.plans.fact_tables import POST_LOAD_STEPS, PostLoadHook
from passata.session import build_session
from passata.sources.warehouse import Warehouse
from passata.streaming.runner import StreamSettings

log = logging.getLogger("passata")

# Scheduled runs must report a failed step through their exit code.
_SCHEDULER_DEFAULTS = {"raise_on_failure": True}


def hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def post_load_step(name: str) -> PostLoadHook | None:
    if name not in POST_LOAD_STEPS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(POST_LOAD_STEPS)}")
    return POST_LOAD_STEPS[name]


_OPTION_TYPES = {
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM:SSZ"},
    timedelta: {"type": hours, "metavar": "HOURS"},
    PostLoadHook: {
        "type": post_load_step,
        "metavar": f"{{{','.join(POST_LOAD_STEPS)}}}",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="passata", description=__doc__)
    subparsers = parser.add_subparsers(
        title="jobs", dest="job", metavar="JOB", required=True
    )
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the landed and initial tables"
        )
        subparser.add_argument(
            "--output",
            help="folder of the tables that jobs write; without it the run is a trial",
        )
        subparser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="print so many result rows",
        )
        subparser.add_argument(
            "--save-as",
            metavar="TABLE",
            help="also keep the result as the table results/TABLE",
        )
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 0 on success, 1 on failure."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job_name, input_dir, output_dir, master, show_rows, result_table = (
        options.pop(key)
        for key in ("job", "input", "output", "master", "show", "save_as")
    )
    if "poll_seconds" in options:
        options["pace"] = StreamSettings(
            options.pop("files_per_batch"), options.pop("poll_seconds")
        )
    if result_table and not output_dir:
        parser.error("--save-as needs --output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session(master)
        if not output_dir:
            log.warning(
                "no --output: this is a trial, and no later job will see what it writes"
            )
        result_df = discover_jobs()[job_name](spark, input_dir, output_dir, **options)
        if result_table:
            result_df = Warehouse(spark, input_dir, output_dir).replace(
                f"results/{result_table}", result_df
            )
        if show_rows:
            result_df.show(show_rows, truncate=40)
    except JobError as error:
        log.error("%s failed: %s", job_name, error)
        return 1
    except Exception:
        log.exception("%s failed", job_name)
        return 1
    return 0


def _get_job_parameters(job: Callable) -> Iterator[inspect.Parameter]:
    for parameter in inspect.signature(job).parameters.values():
        if parameter.annotation is StreamSettings:
            yield from inspect.signature(StreamSettings).parameters.values()
        elif parameter.kind is parameter.KEYWORD_ONLY:
            yield parameter


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    default = _SCHEDULER_DEFAULTS.get(parameter.name, parameter.default)
    if default is parameter.empty:
        option_kwargs = {"required": True}
    else:
        option_kwargs = {
            "default": default,
            "help": f"default: {getattr(default, '__name__', default)}",
        }
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        **option_kwargs,
        **_get_option_type_kwargs(parameter.annotation),
    )


def _get_option_type_kwargs(annotation: object) -> dict:
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is UnionType:
        return _get_option_type_kwargs(
            next(arg for arg in type_args if arg is not NoneType)
        )
    if origin is Sequence:
        return {"nargs": "+", **_get_option_type_kwargs(type_args[0])}
    if origin is typing.Literal:
        return {"choices": type_args}
    return _OPTION_TYPES.get(annotation, {"type": annotation})
