"""CLI entry point for ``python -m costlens`` and ``spark-submit``."""

from costlens.cli import main

if __name__ == "__main__":
    main()
