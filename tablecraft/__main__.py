"""Run a job with ``python -m tablecraft`` or ``spark-submit``."""

from tablecraft.cli import main

if __name__ == "__main__":
    main()
