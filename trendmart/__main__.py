"""Entry point for ``python -m trendmart`` and ``spark-submit``."""

from trendmart.cli import main

if __name__ == "__main__":
    main()
