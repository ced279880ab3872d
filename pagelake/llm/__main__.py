"""Run a corpus job from the command line: ``python -m pagelake.llm --help``."""

from pagelake.cli import main
from pagelake.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
