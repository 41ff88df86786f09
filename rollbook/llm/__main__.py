"""CLI entry point for the corpus jobs: ``python -m rollbook.llm JOB INPUT_DIR [OUTPUT_DIR]``."""

from rollbook.cli import main
from rollbook.jobs import get_module_jobs
from rollbook.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
