"""Run a corpus job from the command line: `python -m playweave.llm`."""

from playweave.cli import get_module_jobs, main
from playweave.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
