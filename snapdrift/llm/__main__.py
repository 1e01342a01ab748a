"""CLI entry point for the corpus jobs: `python -m snapdrift.llm JOB --data-dir FOLDER`."""

from snapdrift import cli
from snapdrift.llm.queries import JOBS

if __name__ == "__main__":
    raise SystemExit(cli.main(jobs={job.__name__: job for job in JOBS}))
