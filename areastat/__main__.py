"""Entry point for ``python -m areastat`` and ``spark-submit``."""

import sys

from areastat.cli import main

if __name__ == "__main__":
    sys.exit(main())
