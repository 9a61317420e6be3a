"""Entry point for the corpus CLI: `python -m shopstrata.llm`."""

import sys

from shopstrata.llm.cli import main

sys.exit(main())
