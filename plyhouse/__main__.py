"""CLI entry point for ``python -m plyhouse``."""

import sys

from plyhouse.cli import main

sys.exit(main())
