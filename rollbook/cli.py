"""Command-line interface: ``python -m rollbook JOB INPUT_DIR [OUTPUT_DIR] [options]``."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone

from rollbook.jobs import Job, get_all_jobs
from rollbook.session import session_builder
from rollbook.sources.outputs import Outputs
from rollbook.sources.scratch import scratch_scope
from rollbook.streaming.runner import AVAILABLE_NOW, Pace


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one of ``jobs`` (default: the registry jobs) and print the first rows of its result.

    A job that writes its own tables publishes them to ``OUTPUT_DIR``. For any other job, the
    returned DataFrame is published there under the job's name.
    """
    options = vars(build_parser(jobs).parse_args(argv))
    job, input_dir, output_dir = (
        options.pop(name) for name in ("job", "input_dir", "output_dir")
    )
    if "batch_bytes" in options:
        options["pace"] = Pace(options.pop("batch_bytes"), options.pop("every"))
    writes_tables = "output_dir" in inspect.signature(job).parameters
    if writes_tables:
        options["output_dir"] = output_dir

    spark = session_builder(f"rollbook {job.__name__}").getOrCreate()
    with scratch_scope():
        result = job(spark, input_dir, **options)
        if output_dir and not writes_tables:
            outputs = Outputs(spark, output_dir)
            outputs.write(job.__name__, result)
            outputs.publish()
            result = outputs.read(job.__name__)
        result.show()


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="rollbook", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_arguments(subparser, job)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add the job's arguments and defaults; ``now`` and ``today`` default to current UTC time."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    time_defaults = {"now": now, "today": now.date()}
    parser.set_defaults(job=job)
    parser.add_argument("input_dir", help="the folder with the input tables")
    parser.add_argument("output_dir", nargs="?", help="the folder to publish to")
    for name, parameter in inspect.signature(job).parameters.items():
        if isinstance(parameter.default, Pace):
            parser.add_argument(
                "--batch-bytes", type=int, default=AVAILABLE_NOW.batch_bytes
            )
            parser.add_argument(
                "--every", help="keep polling at this interval, e.g. '1 minute'"
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_get_value_parser(parameter.default),
                default=time_defaults.get(name, parameter.default),
                help="default: %(default)s",
            )


def _get_value_parser(default: object) -> Callable[[str], object]:
    """Return a parser for the default's type. Dates and times use ISO format; lists use JSON."""
    if isinstance(default, date):
        return type(default).fromisoformat
    return json.loads if isinstance(default, tuple) else type(default)
