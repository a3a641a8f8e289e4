"""CLI entry point. Run with ``python -m fleetgauge``, or pass this file to ``spark-submit``."""

from fleetgauge.cli import main

if __name__ == "__main__":
    main()
