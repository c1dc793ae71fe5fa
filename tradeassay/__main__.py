"""Entry point for ``python -m tradeassay`` and ``spark-submit``."""

import sys

from tradeassay.cli import main

if __name__ == "__main__":
    sys.exit(main())
