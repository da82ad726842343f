"""Entry point for ``python -m hailhouse`` and for spark-submit."""

from hailhouse.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
