"""Entry point for ``python -m cadreflow`` and ``spark-submit``."""

import sys

from cadreflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
