"""Entry point for `python -m solarcast.llm JOB --input DIR --output DIR`."""

from solarcast.llm.command_line import run_job_cli
from solarcast.llm.queries import JOBS

if __name__ == "__main__":
    run_job_cli(JOBS)
