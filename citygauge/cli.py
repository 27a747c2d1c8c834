"""Command-line interface: ``python -m citygauge JOB --input FOLDER [--output FOLDER] ...``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from citygauge import plans, sectors, streaming
from citygauge.session import build_session
from citygauge.sources.versioned import Output
from citygauge.streaming.runner import Pace


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs by name: public ``(spark, data_dir, ...)`` functions in the job packages."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, job in inspect.getmembers(importlib.import_module(module.name)):
                if inspect.isfunction(job) and not name.startswith("_"):
                    if list(inspect.signature(job).parameters)[:2] == [
                        "spark",
                        "data_dir",
                    ]:
                        jobs_by_name[name] = job
    return dict(sorted(jobs_by_name.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If an output directory is given, reports are published under the job name."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("citygauge").setLevel(logging.INFO)

    params = inspect.signature(args.job).parameters
    options = {name: value for name, value in vars(args).items() if name in params}
    if "pace" in params:
        options["pace"] = Pace(
            **{field.name: getattr(args, field.name) for field in fields(Pace)}
        )
    spark = build_session(args.job.__name__)
    result_df = args.job(spark, **options)
    if args.output_dir is None:
        result_df.show(truncate=40)
    elif "output_dir" not in params:
        Output(spark, args.output_dir).publish(args.job.__name__, result_df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="citygauge", description="Run a sensor job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        add_arg = subparser.add_argument
        params = inspect.signature(job).parameters
        add_arg(
            "--input",
            dest="data_dir",
            required=True,
            help="input folders, with commas between",
        )
        add_arg(
            "--output",
            dest="output_dir",
            help="folder to write to; else rows are shown",
        )
        if "sectors" in params:
            add_arg("--sectors", nargs="+", choices=sectors.ALL, default=sectors.ALL)
        if "store_length" in params:
            add_arg(
                "--store-length", type=int, help="newest samples to keep per sensor"
            )
        if "load" in params:
            add_arg(
                "--no-load",
                dest="load",
                action="store_false",
                help="only answer the requests",
            )
        if "archive_dir" in params:
            add_arg(
                "--archive",
                dest="archive_dir",
                help="folder of the archive; else the output",
            )
        if "cut_ms" in params:
            add_arg(
                "--cut-ms", type=int, help="polling time at which the stream takes over"
            )
        if "wait_ms" in params:
            default = params["wait_ms"].default
            add_arg(
                "--wait-ms",
                type=int,
                default=default,
                help="how far packets may lag behind",
            )
        if "pace" in params:
            add_arg(
                "--restart",
                dest="restart_dir",
                help="folder that lets a later run resume",
            )
            add_arg(
                "--files-per-batch",
                type=int,
                help="input files to take per micro-batch",
            )
            add_arg(
                "--interval",
                help='keep running, with a batch every so often: "5 seconds"',
            )
            add_arg(
                "--change-lateness-ms",
                type=int,
                help="let packets wait for changes so late",
            )
            add_arg("--max-wait-ms", type=int, help="but no longer than this")
            add_arg(
                "--end-of-input",
                action="store_true",
                help="release all that waits, for good",
            )
            add_arg(
                "--accept-disorder",
                action="store_true",
                help="only warn of input out of order",
            )
    return parser
