"""CLI entry point. Run ``python -m feedtide`` or pass this file to ``spark-submit``."""

from feedtide.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
