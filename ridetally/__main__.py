"""Entry point for ``python -m ridetally`` and for ``spark-submit``."""

import sys

from ridetally.cli import main

if __name__ == "__main__":
    sys.exit(main())
