"""CLI entry point: ``python -m quayline`` or ``spark-submit quayline/__main__.py``."""

from quayline.cli import main

if __name__ == "__main__":
    main()
