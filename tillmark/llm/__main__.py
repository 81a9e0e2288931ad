"""CLI entry point for the corpus jobs: ``python -m tillmark.llm <job> <corpus folder>``."""

from tillmark.cli import main
from tillmark.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
