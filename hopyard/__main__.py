"""Entry point for ``python -m hopyard`` and ``spark-submit``."""

import sys

from hopyard.cli import main

if __name__ == "__main__":
    sys.exit(main())
