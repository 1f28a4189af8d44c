"""CLI entry point for the corpus jobs: ``python -m trendmart.llm JOB DATA_DIR``."""

from trendmart.catalog import get_module_jobs
from trendmart.cli import run_jobs_cli
from trendmart.llm import jobs

if __name__ == "__main__":
    run_jobs_cli(get_module_jobs(jobs), "trendmart.llm")
