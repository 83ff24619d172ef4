"""CLI entry point for `python -m effortbook` and `spark-submit`."""

from effortbook.cli import main

if __name__ == "__main__":
    main()
