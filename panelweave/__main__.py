"""CLI entry point for ``python -m panelweave`` and ``spark-submit``."""

import sys

from panelweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
