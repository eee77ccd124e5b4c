"""Command-line entry point for ``python -m playmart``."""

import sys

from playmart.cli import main

sys.exit(main())
