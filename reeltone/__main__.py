"""Entry point for ``python -m reeltone`` and ``spark-submit``."""

from reeltone.cli import main

if __name__ == "__main__":
    main()
