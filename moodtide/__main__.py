"""CLI entry point for ``python -m moodtide`` and ``spark-submit moodtide/__main__.py``."""

import sys

from moodtide.cli import main

sys.exit(main())
