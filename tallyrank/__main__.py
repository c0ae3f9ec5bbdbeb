"""Entry point for ``python -m tallyrank`` and ``spark-submit``."""

from tallyrank.cli import main

if __name__ == "__main__":
    main()
