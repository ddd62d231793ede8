"""CLI entry point for ``python -m modelmill`` and ``spark-submit``."""

from modelmill.cli import main

if __name__ == "__main__":
    main()
