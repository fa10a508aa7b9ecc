"""CLI entry point for `python -m ledgerloom` and `spark-submit ledgerloom/__main__.py`."""

import sys

from ledgerloom.cli import main

sys.exit(main())
