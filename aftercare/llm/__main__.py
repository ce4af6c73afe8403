"""CLI for the corpus queries: ``python -m aftercare.llm <query> <data_dir> [options]``."""

import sys

from aftercare.cli import main
from aftercare.jobs import discover_jobs
from aftercare.llm import queries

sys.exit(main(jobs=discover_jobs([queries])))
