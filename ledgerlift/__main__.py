"""CLI entry point for `python -m ledgerlift` and `spark-submit`."""

import sys

from ledgerlift.cli import main

if __name__ == "__main__":
    sys.exit(main())
