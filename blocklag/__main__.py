"""CLI entry point for `python -m blocklag`, also usable as the `spark-submit` application file."""

from blocklag.cli import main

if __name__ == "__main__":
    main()
