"""CLI entry point. Run with `python -m admart`, or pass this file to `spark-submit`."""

from admart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
