"""Entry point for `python -m tierlake` and `spark-submit`."""

from tierlake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
