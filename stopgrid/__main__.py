"""CLI entry point for ``python -m stopgrid`` and ``spark-submit stopgrid/__main__.py``."""

import sys

from stopgrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
