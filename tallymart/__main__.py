"""Entry point for ``python -m tallymart`` and spark-submit."""

import sys

from tallymart.cli import main

sys.exit(main())
