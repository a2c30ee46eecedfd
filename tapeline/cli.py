"""Run ingestion stages as services, maintain their storage, or run a job once."""

import argparse
import inspect
import logging
import os
import signal
import threading
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tapeline.catalog import Job, discover_jobs
from tapeline.session import build_session
from tapeline.settings import Settings
from tapeline.streaming.ingestion import Ingestion, run_until

_SERVICES = {
    "produce": ("Publish the landed feed to the topic.", [Ingestion.producer]),
    "write-lake": ("Decode the topic into the lake.", [Ingestion.lake_writer]),
    "load-curated": (
        "Load new lake files into the curated table.",
        [Ingestion.curated_loader],
    ),
    "ingest": (
        "Run all three stages.",
        [Ingestion.producer, Ingestion.lake_writer, Ingestion.curated_loader],
    ),
}
_MAINTENANCE_TASKS = {
    "progress": Ingestion.progress,
    "backfill-lake": Ingestion.backfill_lake,
    "merge-curated": Ingestion.merge_curated,
    "compact-curated": Ingestion.compact_curated,
}
_LOG_LEVELS = ("debug", "info", "warning", "error")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(arguments.log_level.upper())
    arguments.run(arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their flags."""
    parser = argparse.ArgumentParser(prog="tapeline", description=__doc__)
    parser.add_argument("--log-level", default="info", choices=_LOG_LEVELS)
    subparsers = parser.add_subparsers(required=True, dest="command")

    for name, (help_text, stages) in _SERVICES.items():
        service_parser = subparsers.add_parser(name, help=help_text)
        service_parser.add_argument(
            "--once", action="store_true", help="catch up, then exit"
        )
        service_parser.set_defaults(run=_serve, stages=stages)
        _add_settings_arguments(service_parser)

    for name, task in _MAINTENANCE_TASKS.items():
        maintenance_parser = subparsers.add_parser(name, help=task.__doc__)
        maintenance_parser.set_defaults(run=_look_after, task=task)
        _add_settings_arguments(maintenance_parser)
        _add_output_argument(maintenance_parser)

    job_parser = subparsers.add_parser("job", help="Run a job on a data directory.")
    job_subparsers = job_parser.add_subparsers(required=True, metavar="NAME")
    for name, job in discover_jobs().items():
        _add_job_arguments(
            job_subparsers.add_parser(name, help=job.__doc__.replace("%", "%%")), job
        )
    return parser


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    for setting in fields(Settings):
        choices = setting.metadata["choices"] or None
        parser.add_argument(
            _to_flag(setting.name), choices=choices, help=setting.metadata["help"]
        )


def _add_output_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    options = list(inspect.signature(job).parameters.values())[2:]
    parser.set_defaults(
        run=_run_job, job=job, options=[option.name for option in options]
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder of tables, or an ingestion root"
    )
    _add_output_argument(parser)
    for option in options:
        parse = {datetime: _moment, int: int, float: float}.get(
            type(option.default), str
        )
        parser.add_argument(
            _to_flag(option.name),
            type=parse,
            default=option.default,
            help="default: %(default)s",
        )


def _moment(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_ingestion(arguments: argparse.Namespace) -> Ingestion:
    try:
        settings = Settings.gather(vars(arguments), os.environ)
    except ValueError as error:
        raise SystemExit(f"tapeline: {error}") from error
    spark = build_session(f"tapeline {arguments.command}", settings.spark_conf())
    return Ingestion(spark, settings)


def _serve(arguments: argparse.Namespace) -> None:
    ingestion = _build_ingestion(arguments)
    stages = [build_stage(ingestion) for build_stage in arguments.stages]
    stop_event = threading.Event()
    if arguments.once:
        stop_event.set()
    else:
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
    run_until(stop_event, stages, ingestion.settings.trigger_seconds)


def _look_after(arguments: argparse.Namespace) -> None:
    _write_or_show(arguments.task(_build_ingestion(arguments)), arguments.output)


def _run_job(arguments: argparse.Namespace) -> None:
    options = {name: getattr(arguments, name) for name in arguments.options}
    spark = build_session(f"tapeline {arguments.job.__name__}")
    _write_or_show(
        arguments.job(spark, arguments.data_dir, **options), arguments.output
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)
