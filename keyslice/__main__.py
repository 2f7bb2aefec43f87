"""Entry point for ``python -m keyslice`` and ``spark-submit``."""

from keyslice.cli import main

if __name__ == "__main__":
    main()
