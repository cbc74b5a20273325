"""CLI entry point for ``python -m seafret`` and ``spark-submit``."""

from seafret.cli import main

if __name__ == "__main__":
    main()
