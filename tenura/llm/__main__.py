"""Command-line entry point for the corpus jobs: ``python -m tenura.llm <job> --source <folder> [options]``."""

import sys

from tenura.cli import main
from tenura.llm.jobs import JOBS

sys.exit(main(jobs=JOBS))
