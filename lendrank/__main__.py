"""CLI entry point for `python -m lendrank` and `spark-submit`."""

import sys

from lendrank.cli import main

sys.exit(main())
