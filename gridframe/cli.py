"""The command line: list the jobs, run one, or load a folder of maze files."""

import argparse
import inspect
from collections.abc import Sequence

from gridframe.catalog import JOBS, Jobs
from gridframe.runtime import build_session
from gridframe.sources.tables import write_and_read
from gridframe.stores.folder_load import load_folder


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Parse `argv` (the process arguments by default) and run the requested command."""
    args = _build_parser(jobs).parse_args(argv)
    if args.command == "list":
        summaries = {
            name: inspect.getdoc(job).splitlines()[0] for name, job in jobs.items()
        }
        print(
            "".join(f"{name:<30}{summary}\n" for name, summary in summaries.items()),
            end="",
        )
        return
    if args.command == "load":
        report_df = load_folder(build_session(args.master), args.folder, args.output)
        report_df.show(args.show, truncate=40)
        return

    job = jobs[args.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    job_kwargs = {"output_dir": args.output} if accepts_output_dir else {}
    result_df = job(build_session(args.master), args.tables, **job_kwargs)
    if args.output:
        result_df = write_and_read(result_df, args.output, args.job)
    result_df.show(args.show, truncate=40)


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    run = subparsers.add_parser("run", help="run one job")
    run.add_argument(
        "job", choices=jobs, metavar="JOB", help="a name from `gridframe list`"
    )
    run.add_argument("--tables", required=True, help="the folder of input tables")
    run.add_argument(
        "--output", help="a folder for the result and the job's other outputs"
    )
    load = subparsers.add_parser(
        "load", help="load a folder tree of maze files into tables"
    )
    load.add_argument("folder", help="where the maze files lie; it is only read")
    load.add_argument(
        "--output", required=True, help="a folder for `squares` and `quarantine`"
    )
    for subparser in (run, load):
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser
