"""CLI entry point for the corpus jobs: ``python -m lowtide.llm JOB SOURCE [--set NAME=VALUE]``."""

from lowtide.cli import main
from lowtide.llm import jobs

if __name__ == "__main__":
    main(areas=[jobs])
