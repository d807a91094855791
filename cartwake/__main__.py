"""CLI entry point for `python -m cartwake` and `spark-submit`."""

from cartwake.cli import main

if __name__ == "__main__":
    main()
