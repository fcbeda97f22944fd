"""Run a corpus job from the command line: ``python -m gangway.llm JOB DATA [options]``."""

from gangway.__main__ import main
from gangway.llm.jobs import JOBS

if __name__ == "__main__":
    main(JOBS)
