"""Command-line entry point: `python -m claimloom JOB --input FOLDER --output FOLDER`."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import date
from typing import get_args

from claimloom.catalog import Job, all_jobs
from claimloom.session import build_session
from claimloom.sources.store import TableStore
from claimloom.study import DEFAULT_STUDY, Study

_COMMON_PARAMETERS = ("spark", "input_dir", "output_dir", "study")


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run one job. If it does not write its own output, save the result as a table named after the job."""
    jobs = jobs or all_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)

    job = jobs[args.job]
    options = vars(args)
    options["study"] = replace(
        DEFAULT_STUDY,
        **{
            field.name: options[field.name]
            for field in fields(Study)
            if field.name in options
        },
    )
    job_kwargs = {
        name: options[name]
        for name in inspect.signature(job).parameters
        if name in options
    }

    spark = build_session(args.master)
    result_df = job(spark, **job_kwargs)
    if args.save_as or "output_dir" not in job_kwargs:
        result_df = TableStore(spark, args.output_dir).replace(
            args.save_as or args.job, result_df
        )
    if args.show:
        result_df.show(args.show, truncate=40)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimloom", description="Claims, provider and launch analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input",
            dest="input_dir",
            required=True,
            help="folder with the raw tables",
        )
        subparser.add_argument(
            "--output",
            dest="output_dir",
            required=True,
            help="folder for the stored tables",
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="print the first rows of the result",
        )
        subparser.add_argument(
            "--save-as", metavar="TABLE", help="store the result under this name"
        )
        parameters = inspect.signature(job).parameters
        for parameter in parameters.values():
            if parameter.name not in _COMMON_PARAMETERS:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        if "study" in parameters:
            study_group = subparser.add_argument_group("study")
            for field in fields(Study):
                _add_option(study_group, field.name, field.type, field.default)
    return parser


def _add_option(group, name: str, annotation: type, default: object) -> None:
    """Add a typed option, parsing dates as ISO 8601 and lists as JSON. If omitted, the job's default applies."""
    converters = {date: date.fromisoformat, int: int, float: float, str: str}
    converter = (
        str
        if get_args(annotation) == (str, type(None))
        else converters.get(annotation, json.loads)
    )
    group.add_argument(
        f"--{name.replace('_', '-')}",
        type=converter,
        default=argparse.SUPPRESS,
        help=f"default: {default}",
    )
