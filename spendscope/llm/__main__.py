"""CLI entry point: ``python -m spendscope.llm``."""

from spendscope.llm.jobs import main

if __name__ == "__main__":
    main()
