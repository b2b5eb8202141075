"""Entry point for ``python -m callgauge`` and ``spark-submit``."""

import sys

from callgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
