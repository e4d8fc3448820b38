"""Corpus CLI entry point for ``python -m moodtide.llm`` and ``spark-submit moodtide/llm/__main__.py``."""

import sys

from moodtide.llm.cli import main

sys.exit(main())
