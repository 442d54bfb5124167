"""Run a corpus job from the command line: ``python -m oddsloom.llm JOB DATA_DIR``."""

from oddsloom.cli import get_module_jobs, main
from oddsloom.llm import jobs

main(jobs=get_module_jobs(jobs))
