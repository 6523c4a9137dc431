"""Entry point for ``python -m annals`` and for ``spark-submit``."""

import sys

from annals.cli import main

if __name__ == "__main__":
    sys.exit(main())
