"""Entry point for ``python -m deedflow``."""

import sys

from deedflow.cli import main

sys.exit(main())
