"""Entry point for ``python -m tallymart.llm``, the corpus operator CLI."""

import sys

from tallymart.llm.cli import main

sys.exit(main())
