"""CLI entry point for ``python -m hazeline``."""

import sys

from hazeline.cli import main

sys.exit(main())
