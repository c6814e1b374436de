"""CLI entry point, run with `python -m wallglean` or as the `spark-submit` application file."""

from wallglean.cli import main

if __name__ == "__main__":
    main()
