"""Command-line entry point: ``python -m laurel``."""

import sys

from laurel.cli import main

sys.exit(main())
