"""Run with ``python -m tallyhouse``, or pass this file to ``spark-submit``."""

from tallyhouse.cli import main

if __name__ == "__main__":
    main()
