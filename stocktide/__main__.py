"""Entry point for ``python -m stocktide`` and for ``spark-submit``."""

from stocktide.cli import main

if __name__ == "__main__":
    main()
