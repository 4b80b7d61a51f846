"""CLI entry point for the corpus jobs: `python -m aislewise.llm JOB DATA_DIR [options]`."""

from aislewise.cli import get_module_jobs, main
from aislewise.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
