"""Entry point for ``python -m leadledger`` and ``spark-submit``."""

import sys

from leadledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
