"""CLI entry point for ``python -m tillwake`` and ``spark-submit``."""

from tillwake.cli import main

if __name__ == "__main__":
    main()
