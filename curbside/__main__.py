"""CLI entry point for `python -m curbside` and `spark-submit curbside/__main__.py`."""

from curbside.cli import main

if __name__ == "__main__":
    main()
