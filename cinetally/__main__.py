"""CLI entry point. Run it with ``python -m cinetally``, or pass this file to ``spark-submit``."""

from cinetally.cli import main

if __name__ == "__main__":
    main()
