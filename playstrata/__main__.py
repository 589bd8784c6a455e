"""Entry point for ``python -m playstrata`` and for ``spark-submit``."""

import sys

from playstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
