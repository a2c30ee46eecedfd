"""CLI entry point for ``python -m tapeline`` or ``spark-submit tapeline/__main__.py``."""

from tapeline.cli import main

if __name__ == "__main__":
    main()
