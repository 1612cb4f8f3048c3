"""Entry point for `python -m opsflow` and spark-submit."""

from opsflow.cli import main

if __name__ == "__main__":
    main()
