"""Run a job from the command line: ``python -m panelwright JOB DATA_DIR --out OUT_DIR``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from panelwright import plans, streaming
from panelwright.models.tuning import QUICK_SEARCH
from panelwright.plans.tuned_forests import downloads_to_tier_forest
from panelwright.session import allocate_unique_path, get_session
from panelwright.sources.downloads import read_named_exports
from panelwright.sources.outputs import JobOutput, logger
from panelwright.sources.tables import table_path

# Job-specific flags, mapped to (parameter name, value, help text).
_JOB_FLAGS = {
    "--quick-search": (
        "search",
        QUICK_SEARCH,
        "tune with three small forests instead of fifty",
    ),
    "--exact-neighbours": (
        "exact_neighbours",
        True,
        "oversample between true nearest neighbours, at any cost",
    ),
    "--refit": (
        "refit",
        True,
        "fit a new model instead of scoring with the one saved in OUT_DIR",
    ),
    "--reload": (
        "reload",
        True,
        "store the panels anew instead of using those stored in OUT_DIR",
    ),
    "--staged": (
        "staged",
        True,
        "stream from a copy of the new rows, for a table whose files get rewritten",
    ),
}


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the module's public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the jobs in all batch and streaming modules."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    job_list = "\n".join(
        f"  {name:<28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "panelwright",
        epilog=f"jobs:\n{job_list}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of the Parquet tables"
    )
    parser.add_argument(
        "--out",
        metavar="OUT_DIR",
        help="write the result and reports below OUT_DIR/JOB",
    )
    parser.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="the format of the result",
    )
    parser.add_argument(
        "--downloads",
        action="store_true",
        help="DATA_DIR holds exports named AREA.NUMBER.DATASET.csv",
    )
    for flag, (parameter, value, help_text) in _JOB_FLAGS.items():
        parser.add_argument(
            flag, dest=parameter, action="store_const", const=value, help=help_text
        )
    return parser


def _load_downloads(output: JobOutput, downloads_dir: str) -> str:
    """Load downloaded files into the ``export_files`` table of a new data directory and return that directory."""
    files, misnamed_files = read_named_exports(output.spark, downloads_dir)
    data_dir = allocate_unique_path(output.spark, "downloads")
    with output:
        files.write.parquet(table_path(data_dir, "export_files"))
        output.warn("misnamed_files", misnamed_files)
    return data_dir


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run one job, write its result if an output directory is given, and show the first rows."""
    jobs = jobs or find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job_params = inspect.signature(jobs[args.job]).parameters
    job_kwargs = {"out_dir": args.out} if "out_dir" in job_params else {}
    for flag, (parameter, value, _) in _JOB_FLAGS.items():
        if getattr(args, parameter):
            if parameter not in job_params:
                parser.error(f"{args.job} does not take {flag}")
            job_kwargs[parameter] = value
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)

    spark = get_session()
    job = jobs[args.job]
    data_dir = args.data_dir
    if args.downloads and job is not downloads_to_tier_forest:
        data_dir = _load_downloads(JobOutput(spark, args.job, args.out), data_dir)
    result = job(spark, data_dir, **job_kwargs)
    if args.out:
        result = JobOutput(spark, args.job, args.out).snapshot(
            "result", result, args.format
        )
    result.show()
