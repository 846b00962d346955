"""Run a corpus job from the command line: ``python -m panelwright.llm JOB DATA_DIR --out OUT_DIR``."""

from panelwright.cli import get_module_jobs, main
from panelwright.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
