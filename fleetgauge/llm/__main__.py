"""Command-line entry point for the corpus jobs."""

from fleetgauge.cli import main
from fleetgauge.llm.jobs import JOBS

if __name__ == "__main__":
    main(commands=JOBS)
