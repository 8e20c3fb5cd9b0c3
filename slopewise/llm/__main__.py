"""Command-line entry point for the corpus jobs, e.g. ``python -m slopewise.llm list``."""

from slopewise.cli import main
from slopewise.llm.jobs import JOBS

main(jobs={job.__name__: job for job in JOBS})
