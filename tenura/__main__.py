"""Entry point for ``python -m tenura`` and ``spark-submit``."""

import sys

from tenura.cli import main

sys.exit(main())
