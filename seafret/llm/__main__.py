"""CLI entry point for the corpus jobs: ``python -m seafret.llm JOB DATA_DIR [options]``."""

from seafret.cli import main
from seafret.jobs import get_module_jobs
from seafret.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
