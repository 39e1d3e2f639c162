"""Entry point for ``python -m cardsieve`` and ``spark-submit``."""

from cardsieve.cli import main

if __name__ == "__main__":
    main()
