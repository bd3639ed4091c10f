"""CLI entry point for ``python -m packlens`` and ``spark-submit``."""

from packlens.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
