"""Command-line interface to run or validate a configured job, run a built-in job, or compact a table."""

import argparse
import inspect
import logging
import pkgutil
import signal
import sys
import time
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from pathlib import Path
from threading import Thread

from pyspark.sql import SparkSession

from catchment import jobs
from catchment.errors import SettingError
from catchment.plans.runner import Runner
from catchment.session import build_session
from catchment.sinks.compaction import PartitionCompactor
from catchment.sinks.folders import ROLL_BYTES
from catchment.sources.dated import utc_today
from catchment.storage.folders import job_folder


def discover_builtin_jobs() -> dict[str, Callable]:
    """Return the public `catchment.jobs` functions whose first parameters are `spark, data_dir`, keyed by name."""
    modules = [
        import_module(module_info.name)
        for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(level=logging.WARNING, format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(argv)
    try:
        options.action(options)
    except SettingError as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="catchment", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="run the job that a JSON file describes"
    )
    run_parser.add_argument("config", type=Path)
    run_parser.add_argument(
        "--work-dir",
        required=True,
        help="shared folder for the job's state; reuse it to resume",
    )
    run_parser.add_argument("--data-dir", help="the landing area")
    run_parser.add_argument(
        "--continuous", action="store_true", help="go on every batch_interval seconds"
    )
    run_parser.add_argument(
        "--resubmit",
        action="store_true",
        help="first clear the ledger, unless isclean is false",
    )
    run_parser.set_defaults(action=_run)

    check_parser = subparsers.add_parser(
        "check", help="check a JSON configuration without reading any data"
    )
    check_parser.add_argument("config", type=Path)
    check_parser.set_defaults(action=_check)

    job_parser = subparsers.add_parser(
        "job", help="run a ready-made job over a landing area"
    )
    job_parser.add_argument("name")
    job_parser.add_argument("--data-dir", required=True, help="the landing area")
    job_parser.add_argument(
        "--work-dir", help="shared folder for the job's state; reuse it to resume"
    )
    job_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    job_parser.set_defaults(action=_job)

    compact_parser = subparsers.add_parser(
        "compact", help="merge the small files of a catalog table's finished days"
    )
    compact_parser.add_argument("table")
    compact_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=utc_today(),
        help="the first day to leave alone",
    )
    compact_parser.add_argument("--file-bytes", type=int, default=ROLL_BYTES)
    compact_parser.set_defaults(action=_compact)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        action=_list_jobs
    )
    return parser


def _run(options: argparse.Namespace) -> None:
    runner = Runner(
        job_folder(build_session(), "configured", options.work_dir), options.data_dir
    )
    if options.continuous:
        _stop_streams_on_signal(runner.spark)
    counts = runner.run(
        options.config.read_text(encoding="utf-8"), options.continuous, options.resubmit
    )
    print(f"read {counts.read}, delivered {counts.delivered}")


def _stop_streams_on_signal(spark: SparkSession) -> None:
    """Stop active streaming queries on SIGINT or SIGTERM, so a continuous run ends as 'stopped'."""

    def stop_streams() -> None:
        while not (queries := spark.streams.active):
            time.sleep(0.1)
        for query in queries:
            query.stop()

    # The handler interrupts a thread blocked on the JVM, so its own JVM calls must run on a separate thread.
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(
            signum, lambda *_: Thread(target=stop_streams, daemon=True).start()
        )


def _check(options: argparse.Namespace) -> None:
    config = Runner(job_folder(build_session(), "check")).check(
        options.config.read_text(encoding="utf-8")
    )
    print(f"{config.name}: ok")


def _job(options: argparse.Namespace) -> None:
    if not (job := discover_builtin_jobs().get(options.name)):
        raise SettingError(
            f"there is no job {options.name!r}; 'catchment jobs' lists them"
        )
    job_kwargs = (
        {"work_dir": options.work_dir}
        if "work_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(build_session(), options.data_dir, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _compact(options: argparse.Namespace) -> None:
    days = PartitionCompactor(build_session(), options.table, options.file_bytes).run(
        options.as_of
    )
    print(f"compacted {len(days)} days")


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in sorted(discover_builtin_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
