"""Command-line interface for listing, describing and running jobs."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType

from pyspark.sql import DataFrame

from slopewise.registry import all_jobs
from slopewise.session import create_session
from slopewise.storage.folders import Folder

log = logging.getLogger(__name__)


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Parse the arguments and run the requested command. `jobs` defaults to all registered jobs."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    jobs = jobs or all_jobs()
    if args.command == "list":
        width = max(map(len, jobs))
        print(
            "\n".join(
                f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}"
                for name, job in jobs.items()
            )
        )
        return

    if args.job not in jobs:
        parser.error(f"there is no job '{args.job}'; the command 'list' shows them all")
    job_func = jobs[args.job]
    parameters = dict(list(inspect.signature(job_func).parameters.items())[2:])
    if args.command == "describe":
        print(inspect.getdoc(job_func))
        print(
            *(
                f"  {name} = {parameter.default}"
                for name, parameter in parameters.items()
            ),
            sep="\n",
        )
        return
    if args.output_dir and "output_dir" not in parameters:
        parser.error(
            f"{args.job} keeps no output of its own; use --save-to to write its result"
        )
    job_kwargs = {"output_dir": args.output_dir} if args.output_dir else {}
    for name, _, text in (setting.partition("=") for setting in args.set):
        if name not in parameters:
            parser.error(
                f"{args.job} has no parameter '{name}'; the command 'describe' shows them all"
            )
        try:
            job_kwargs[name] = _value(text, parameters[name].annotation)
        except ValueError:
            parser.error(f"{args.job} cannot take '{text}' as its {name}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("slopewise").setLevel(logging.INFO)
    spark = create_session()
    result = job_func(spark, args.data_dir, **job_kwargs)
    if args.save_to:
        Folder(spark, args.save_to).publish(result)
    else:
        preview = spark.createDataFrame(
            result.limit(args.rows + 1).toArrow(), result.schema
        )
        preview.printSchema()
        preview.show(args.rows, truncate=False)
        if preview.isEmpty():
            log.warning(
                "%s found nothing to work on; 'describe' shows its parameters", args.job
            )


def _value(text: str, annotation: object) -> object:
    """Parse a job parameter according to its type annotation. Booleans and lists use JSON syntax."""
    target_type = (
        typing.get_args(annotation)[0]
        if isinstance(annotation, UnionType)
        else annotation
    )
    return {str: str, int: int, float: float, date: date.fromisoformat}.get(
        target_type, json.loads
    )(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="slopewise",
        description="Typed loading, statistics and regression on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    subparsers.add_parser("describe", help="say what a job does").add_argument("job")
    run_parser = subparsers.add_parser(
        "run", help="run a job and show or save its result"
    )
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir", help="the folder with the input tables")
    run_parser.add_argument(
        "--output-dir",
        help="where a job that writes keeps its tables; name it again to resume",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="give a parameter of the job",
    )
    run_parser.add_argument(
        "--save-to",
        help="write the result as Parquet into this new folder instead of showing it",
    )
    run_parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to show (default: %(default)s)",
    )
    return parser
