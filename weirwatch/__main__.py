"""Entry point for ``python -m weirwatch`` and ``spark-submit``."""

from weirwatch.cli import main

if __name__ == "__main__":
    main()
