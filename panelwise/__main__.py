"""Run the command line: ``python -m panelwise``."""

import sys

from panelwise.cli import main

sys.exit(main())
