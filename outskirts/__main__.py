"""CLI entry point for `python -m outskirts` and `spark-submit`."""

from outskirts.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
