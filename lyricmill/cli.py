"""Command-line interface: `python -m lyricmill JOB --input FOLDER --output FOLDER [options]`.

Each job is a library function. Its docstring provides the help text, and its keyword
parameters become CLI options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lyricmill.plans import (
    classifiers,
    collection,
    ensembles,
    evaluation,
    examples,
    experiments,
    features,
    imports,
    lyrics,
    rosters,
    terms,
)
from lyricmill.session import create_session
from lyricmill.sources.outputs import Output
from lyricmill.streaming import collection as collection_streams
from lyricmill.streaming import monitoring, songs

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    imports,
    rosters,
    collection,
    lyrics,
    features,
    examples,
    terms,
    classifiers,
    evaluation,
    experiments,
    ensembles,
    collection_streams,
    songs,
    monitoring,
)

JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}


def writes_output(job: Job) -> bool:
    """Return whether the job has an `output_dir` parameter."""
    return "output_dir" in inspect.signature(job).parameters


def run_job(
    spark: SparkSession, job: Job, input_dir: str, output_dir: str, **options: object
) -> DataFrame:
    """Run a job. If it writes no output itself, publish its result under the job's name."""
    if writes_output(job):
        return job(spark, input_dir, output_dir, **options)
    report_df = job(spark, input_dir, **options)
    return (Output(spark, output_dir) / job.__name__).publish_table(report_df)


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    run: Callable[..., DataFrame] = run_job,
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    master = options.pop("master")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lyricmill").setLevel(logging.INFO)
    result_df = run(create_session(master), jobs[job_name], **options)
    if num_rows:
        result_df.show(num_rows)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="lyricmill", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.add_argument(
            "--input", dest="input_dir", required=True, metavar="FOLDER"
        )
        command.add_argument(
            "--output", dest="output_dir", required=True, metavar="FOLDER"
        )
        command.add_argument("--master", help="leave out under spark-submit")
        command.add_argument(
            "--show", type=int, default=0, metavar="N", help="print N result rows"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "model_dir":
                command.add_argument(
                    "--model", dest="model_dir", required=True, metavar="FOLDER"
                )
            elif parameter.default not in (inspect.Parameter.empty, None):
                _add_option(command, parameter.name, parameter.default)
    return parser


class _Pairs(argparse.Action):
    """Argparse action that parses NAME=VALUE arguments into a dict."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes pairs of the form NAME=VALUE")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _add_option(command: argparse.ArgumentParser, name: str, default: object) -> None:
    if isinstance(default, Mapping):
        kwargs = {"nargs": "*", "action": _Pairs, "metavar": "NAME=VALUE"}
    elif isinstance(default, tuple):
        kwargs = {"nargs": "*", "type": type(default[0]) if default else str}
    else:
        kwargs = {"type": type(default)}
    flag = "--" + name.replace("_", "-")
    command.add_argument(flag, default=default, help="default: %(default)s", **kwargs)
