"""Entry point for running jobs with ``python -m spendscope`` or ``spark-submit``."""

from spendscope.cli import main

if __name__ == "__main__":
    main()
