"""Profile, clean and classify shape measures of crop specimens on Apache Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from seedsift.errors import DataError, NotFittedError, SchemaError, StageError
from seedsift.jobs import JOBS
from seedsift.plans.reports import report_on_runs
from seedsift.plans.saved_results import chart_folders
from seedsift.plans.stages import STAGES, run_all_stages
from seedsift.runtime import session_builder
from seedsift.sources.tables import write_table
from seedsift.streaming.batches import StreamConfig

_JOB_OPTIONS = ("strict", "bundle", "pace")


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seedsift", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    stage_help = {stage.name: _get_docstring_summary(stage.run) for stage in STAGES}
    for name, summary in (
        stage_help | {"all": "Run the four stages and the charts."}
    ).items():
        stage = subparsers.add_parser(name, help=summary)
        stage.add_argument(
            "data_dir", help="holds specimens.parquet, or one CSV file per split"
        )
        stage.add_argument("output", help="the folder for results and models")
        stage.add_argument(
            "--force", action="store_true", help="repeat stages that are done"
        )

    charts = subparsers.add_parser(
        "charts", help="Write the chart tables of one or more runs."
    )
    charts.add_argument(
        "runs", nargs="+", help="output folders of runs, numbered from 1"
    )
    charts.add_argument(
        "output", help="the folder for the report tables and the charts"
    )

    job = subparsers.add_parser(
        "job", help="Run a single job, and store what it returns."
    )
    job.add_argument(
        "name", choices=JOBS, metavar="name", help="see the command 'jobs'"
    )
    job.add_argument("data_dir", help="holds the input tables")
    job.add_argument("output", help="the folder for everything that the job writes")
    job.add_argument(
        "--strict", action="store_true", help="fail instead of setting rows aside"
    )
    job.add_argument(
        "--bundle", help="score with this saved bundle instead of fitting a model"
    )
    job.add_argument(
        "--pace",
        type=lambda interval: StreamConfig(interval=interval),
        help="keep a stream running, and look for files at this interval, such as '1 minute'",
    )

    subparsers.add_parser("jobs", help="List the jobs.")
    return parser


def _build_charts(
    spark: SparkSession, run_dirs: Sequence[str], output: str
) -> DataFrame:
    chart_folders(spark, run_dirs, output)
    return report_on_runs(spark, run_dirs, output)


def _get_job_options(parser: argparse.ArgumentParser, args: argparse.Namespace) -> dict:
    job_params = inspect.signature(JOBS[args.name]).parameters
    options = {
        name: getattr(args, name) for name in _JOB_OPTIONS if getattr(args, name)
    }
    for name in options.keys() - job_params.keys():
        parser.error(f"{args.name} does not take --{name}")
    return options | ({"output": args.output} if "output" in job_params else {})


def _run_command(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> DataFrame:
    options = _get_job_options(parser, args) if args.command == "job" else {}
    spark = session_builder().getOrCreate()
    if args.command == "job":
        result = JOBS[args.name](spark, args.data_dir, **options)
        return write_table(result, args.output, f"{args.name}.parquet")
    if args.command == "charts":
        return _build_charts(spark, args.runs, args.output)
    outputs = run_all_stages(
        spark, args.data_dir, args.output, args.command, force=args.force
    )
    if args.command == "all":
        _build_charts(spark, [args.output], args.output)
    return outputs


def main(arguments: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(arguments)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:28} {_get_docstring_summary(job)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("seedsift").setLevel(logging.INFO)
    try:
        _run_command(parser, args).show()
    except (
        DataError,
        FileNotFoundError,
        NotFittedError,
        SchemaError,
        StageError,
    ) as error:
        print(f"seedsift: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
