"""Entry point for ``python -m kitchenwatch`` and for ``spark-submit``."""

from kitchenwatch.cli import main

if __name__ == "__main__":
    main()
