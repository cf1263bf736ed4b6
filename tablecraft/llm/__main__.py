"""Run a corpus operator: ``python -m tablecraft.llm --help``."""

from tablecraft.cli import main
from tablecraft.llm.cli import JOBS

if __name__ == "__main__":
    main(offered=JOBS)
