"""Command-line entry point: ``python -m tillwire.llm JOB --data FOLDER [--output FOLDER] [settings]``."""

from tillwire import cli
from tillwire.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs(jobs), tables=jobs.TABLES)
