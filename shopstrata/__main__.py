"""CLI entry point for `python -m shopstrata` and spark-submit."""

import sys

from shopstrata.cli.main import main

sys.exit(main())
