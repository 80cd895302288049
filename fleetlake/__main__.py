"""CLI entry point. Run with ``python -m fleetlake`` or pass this file to spark-submit."""

import sys

from fleetlake.cli import main

sys.exit(main())
