"""Entry point for ``python -m pagelake`` and ``spark-submit``."""

from pagelake.cli import main

if __name__ == "__main__":
    main()
