"""Command-line interface with one subcommand per job, plus archive import and table maintenance."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from types import NoneType
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from rezone.catalog import JOBS, Job
from rezone.plans.importing import Archive, import_archive
from rezone.session import get_session, configure_shuffle_partitions
from rezone.sources.folders import Folder
from rezone.sources.sinks import sink_parquet
from rezone.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _names(text: str) -> tuple[str, ...]:
    return tuple(text.split(","))


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job parameters to expose as CLI options."""
    parameters = inspect.signature(job, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in ("spark", "data_dir", "output_dir")
    ]


def _argparse_kwargs(annotation: object) -> dict[str, object]:
    """Return the ``add_argument`` keyword arguments for parsing the annotated type."""
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if NoneType in get_args(annotation):
        annotation = get_args(annotation)[0]
    return {
        "type": {datetime: _instant, Sequence[str]: _names}.get(annotation, annotation)
    }


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each job's help text and options from its docstring and signature."""
    parser = argparse.ArgumentParser(
        "rezone", description="Restate counts of old zones on today's boundaries."
    )
    parser.add_argument(
        "--master",
        help="where Spark runs, such as 'local[*]'; leave it out under spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    import_cmd = commands.add_parser(
        "import", help="Turn an archive of plain files into a folder of input tables."
    )
    import_cmd.set_defaults(handler=_import)
    import_cmd.add_argument("data_dir", help="the folder to create the tables in")
    for field in dataclasses.fields(Archive):
        import_cmd.add_argument(
            f"--{_to_kebab_case(field.name)}",
            default=field.default,
            help=field.metadata["help"],
        )

    list_cmd = commands.add_parser(
        "list-superseded",
        help="Print the folders that an updated table no longer needs.",
    )
    list_cmd.set_defaults(handler=_list_superseded)
    list_cmd.add_argument("table_dir", help="the folder of the table")

    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_cmd = commands.add_parser(
            _to_kebab_case(name),
            help=description.splitlines()[0],
            description=description,
        )
        job_cmd.set_defaults(handler=_run_job, job=job)
        job_cmd.add_argument("data_dir", help="the folder of the input tables")
        job_cmd.add_argument("output_dir", help="the folder to write to")
        if _writes_files(job):
            job_cmd.add_argument(
                "--save-result",
                action="store_true",
                help=f"also store the returned rows as {name}",
            )
        for option in _get_job_options(job):
            flag = f"--{_to_kebab_case(option.name)}"
            kwargs = _argparse_kwargs(option.annotation)
            job_cmd.add_argument(
                flag, default=option.default, help="default: %(default)s", **kwargs
            )
    return parser


def _writes_files(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    config = Archive(
        **{
            field.name: getattr(args, field.name)
            for field in dataclasses.fields(Archive)
        }
    )
    import_archive(spark, config, args.data_dir)
    log.info("The input tables are in %s.", args.data_dir)


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in VersionedTable.open(spark, args.table_dir).superseded_folders():
        print(folder)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    configure_shuffle_partitions(spark, Folder(spark, args.data_dir).size())
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    if _writes_files(args.job):
        options["output_dir"] = args.output_dir
    result = args.job(spark, args.data_dir, **options)
    if not _writes_files(args.job) or args.save_result:
        sink_parquet(result, args.output_dir, args.job.__name__)
    log.info("The output of %s is in %s.", args.job.__name__, args.output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rezone").setLevel(logging.INFO)
    args.handler(get_session(args.master), args)
