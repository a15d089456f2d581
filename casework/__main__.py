"""CLI entry point for `python -m casework` and spark-submit."""

import sys

from casework.cli import main

if __name__ == "__main__":
    sys.exit(main())
