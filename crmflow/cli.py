"""Run one job from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from crmflow import files
from crmflow.jobs import JOBS
from crmflow.session import build_session
from crmflow.sinks.database import DatabaseSettings
from crmflow.sinks.exports import get_current_export_dir
from crmflow.sinks.tables import publish
from crmflow.sources.inputs import RAW_FIELD_NAMES, InputFolder


def _load_database_settings(path: str) -> DatabaseSettings:
    return DatabaseSettings(**json.loads(Path(path).read_text()))


def _parse_field_mapping(pair: str) -> tuple[str, str]:
    name, source_name = pair.split("=")
    return name, source_name


# argparse settings for each job keyword argument.
_OPTIONS = {
    "count": {"type": int, "help": "deals to list per sales pipeline"},
    "database": {
        "type": _load_database_settings,
        "metavar": "FILE",
        "help": "JSON file with url, staging_table, final_table and connection properties",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '30 seconds', say",
    },
    "idle_days": {"type": int, "help": "days without an update that make a deal idle"},
    "keep_days": {"type": int, "help": "days for which superseded extracts are kept"},
    "last_only": {
        "action": "store_true",
        "help": "put only the last deal into the snapshot",
    },
    "max_files_per_batch": {
        "type": int,
        "help": "work through a backlog in batches of this size",
    },
    "min_similarity": {"type": float, "help": "least share of common trigrams"},
    "only": {"nargs": "+", "metavar": "JOB", "help": "run just these jobs"},
    "properties": {
        "metavar": "COLUMNS",
        "help": "with types, as in 'region string, seats int'",
    },
    "run_id": {"help": "names the run; repeat it to resume a failed one"},
    "standard_types": {
        "nargs": "+",
        "metavar": "TYPE",
        "help": "standard object types to include",
    },
    "strict": {"action": "store_true", "help": "fail if any extract is incomplete"},
    "test_from": {
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "first day of test deals",
    },
    "until": {
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "load months begun before it",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job. Publish a report if ``--output`` is set, otherwise preview it.

    For jobs that write tables, print the current directory of each export in the output.
    """
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    field_names = dict(options.pop("field_names", ()))
    options["input_dir"] = [
        *[InputFolder(path, field_names) for path in options.pop("input", ())],
        *[InputFolder(path, RAW_FIELD_NAMES) for path in options.pop("raw_input", ())],
    ]
    if not options["input_dir"]:
        parser.error("--input or --raw-input is required")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("crmflow").setLevel(logging.INFO)

    name = options.pop("job")
    job = JOBS[name]
    spark = build_session(options.pop("master", None))
    if _writes_tables(job):
        job(spark, **options)
        for table in files.list_names(spark, options["output_dir"]):
            if export_dir := get_current_export_dir(
                spark, f"{options['output_dir']}/{table}"
            ):
                print(f"{table}: {export_dir}")
    elif output_dir := options.pop("output_dir", None):
        publish(job(spark, **options), f"{output_dir}/{name}")
    else:
        job(spark, **options).show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job keyword argument."""
    parser = argparse.ArgumentParser(
        prog="crmflow", description="Spark jobs for CRM data."
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        command.add_argument(
            "--input", nargs="+", metavar="DIR", help="folders to read as one"
        )
        command.add_argument(
            "--raw-input",
            nargs="+",
            metavar="DIR",
            help="the same, for pages in camelCase",
        )
        command.add_argument(
            "--field-names",
            nargs="+",
            type=_parse_field_mapping,
            metavar="NAME=SPELLING",
            help="record fields that the pages of --input spell otherwise",
        )
        command.add_argument(
            "--output",
            dest="output_dir",
            required=_writes_tables(job),
            help="folder to write to",
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        for parameter in list(inspect.signature(job).parameters)[2:]:
            if parameter != "output_dir":
                command.add_argument(
                    f"--{parameter.replace('_', '-')}", **_OPTIONS[parameter]
                )
    return parser


def _writes_tables(job: Callable) -> bool:
    return "output_dir" in inspect.signature(job).parameters
