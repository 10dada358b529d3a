"""Run a job from the command line: ``python -m evenkeel JOB DATA_DIR [NAME=VALUE ...]``."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence

from evenkeel import plans, streaming
from evenkeel.session import build_session


def get_jobs() -> dict[str, Callable]:
    """Return all jobs exported by the modules in ``plans`` and ``streaming``, keyed by name."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def parse_settings(job: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into keyword arguments.

    Values are parsed as JSON. Invalid JSON and values of string-annotated parameters are left as strings.
    """
    parameters = inspect.signature(job).parameters
    settings = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        is_str_param = name in parameters and parameters[name].annotation in (
            str,
            str | None,
        )
        try:
            settings[name] = raw_value if is_str_param else json.loads(raw_value)
        except json.JSONDecodeError:
            settings[name] = raw_value
    return settings


def main(
    argv: Sequence[str] | None = None, known: dict[str, Callable] | None = None
) -> None:
    """List the ``known`` jobs, describe one, or run one, depending on how many arguments are given."""
    known = known or get_jobs()
    parser = argparse.ArgumentParser(
        "evenkeel", description="Run a job; without DATA_DIR, describe it or list all."
    )
    parser.add_argument("job", nargs="?", choices=known, metavar="JOB")
    parser.add_argument(
        "data_dir", nargs="?", metavar="DATA_DIR", help="the folder of the input tables"
    )
    parser.add_argument(
        "settings", nargs="*", metavar="NAME=VALUE", help="keyword arguments of the job"
    )
    parser.add_argument(
        "--result",
        help="a new folder to write the result to as Parquet, instead of showing its start",
    )
    args = parser.parse_intermixed_args(argv)

    if args.job is None:
        print(
            "\n".join(
                f"{name:<28} {inspect.getdoc(job).splitlines()[0]}"
                for name, job in known.items()
            )
        )
        return
    job = known[args.job]
    if args.data_dir is None:
        defaults = "".join(
            f"\n  {name}={value!r}"
            for name, value in (job.__kwdefaults__ or {}).items()
        )
        print(f"{inspect.getdoc(job)}\n{defaults}")
        return

    settings = parse_settings(job, args.settings)
    try:
        inspect.signature(job).bind(None, args.data_dir, **settings)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    result_df = job(build_session(), args.data_dir, **settings)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()
