"""Entry point for ``python -m spotledger`` and ``spark-submit``."""

import sys

from spotledger.cli import main

sys.exit(main())
