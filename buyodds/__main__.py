"""Entry point for ``python -m buyodds`` and ``spark-submit``."""

from buyodds.cli import main

if __name__ == "__main__":
    main()
