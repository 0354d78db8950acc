"""Command-line entry point for the corpus jobs: `python -m ledgerloom.llm`."""

from ledgerloom import catalog, cli
from ledgerloom.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=catalog.jobs_of(jobs))
