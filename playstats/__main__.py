"""The entry point for ``python -m playstats`` and ``spark-submit``."""

import sys

from playstats.cli import main

sys.exit(main())
