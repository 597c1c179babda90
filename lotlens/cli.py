"""Run a job by name: ``python -m lotlens JOB DATA_DIR [option=value ...]``."""

import argparse
import dataclasses
import datetime
import importlib
import inspect
import json
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from lotlens import plans
from lotlens.session import create_session
from lotlens.sources.outputs import FORMAT_OPTIONS, Outputs
from lotlens.streaming import jobs as streaming_jobs

Job = Callable[..., DataFrame]

_JOB_PARAMETERS = (["spark", "data_dir"], ["spark", "warehouse_dir"])


def discover_jobs() -> dict[str, Job]:
    module_names = [
        info.name for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return find_jobs_in_modules(
        [*map(importlib.import_module, module_names), streaming_jobs]
    )


def find_jobs_in_modules(modules: Sequence[ModuleType]) -> dict[str, Job]:
    """Return the public functions whose first parameters are ``spark`` and ``data_dir`` or ``warehouse_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] in _JOB_PARAMETERS
    }


def parse_job_options(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments. Values are JSON, except for string and date options."""
    hints, options = typing.get_type_hints(job), {}
    valid_options = list(inspect.signature(job).parameters)[2:]
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in valid_options:
            raise ValueError(
                f"{job.__name__} has no option {name!r}, only {valid_options}"
            )
        is_str_or_date = _accepts_type(hints[name], str) or _accepts_type(
            hints[name], datetime.date
        )
        options[name] = _coerce_value(
            raw_value if is_str_or_date else json.loads(raw_value), hints[name]
        )
    return options


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    jobs = jobs or discover_jobs()
    jobs_help = "\n".join(
        f"  {name:26}{inspect.getdoc(jobs[name]).splitlines()[0]}"
        for name in sorted(jobs)
    )
    parser = argparse.ArgumentParser(
        "lotlens",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "options",
        nargs="*",
        metavar="option=value",
        help="such as out_dir=/data/out or limit=20",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result there instead of showing its first rows",
    )
    parser.add_argument(
        "--format",
        choices=FORMAT_OPTIONS,
        default="parquet",
        help="the format for --save",
    )
    args = parser.parse_intermixed_args(argv)
    try:
        options = parse_job_options(jobs[args.job], args.options)
    except (ValueError, KeyError) as error:
        parser.error(f"bad option: {error}")

    spark = create_session()
    result_df = jobs[args.job](spark, args.data_dir, **options)
    if args.save:
        Outputs(spark, args.save, args.format).write(args.job, result_df)
    else:
        result_df.show()


def _accepts_type(hint: object, expected_type: type) -> bool:
    return hint in (expected_type, expected_type | None)


def _coerce_value(value: object, hint: object) -> object:
    if dataclasses.is_dataclass(hint):
        field_types = typing.get_type_hints(hint)
        return hint(
            **{
                name: _coerce_value(item, field_types[name])
                for name, item in value.items()
            }
        )
    if typing.get_origin(hint) is Mapping:
        return {
            name: _coerce_value(item, typing.get_args(hint)[1])
            for name, item in value.items()
        }
    if typing.get_origin(hint) is Sequence and not isinstance(value, list):
        return [value]
    return (
        datetime.date.fromisoformat(value)
        if value and _accepts_type(hint, datetime.date)
        else value
    )
