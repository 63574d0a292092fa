"""CLI entry point for the text jobs. List them with `python -m gridframe.llm list`."""

from gridframe.catalog import discover_jobs
from gridframe.cli import main
from gridframe.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
