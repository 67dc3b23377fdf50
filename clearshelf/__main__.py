"""CLI entry point for ``python -m clearshelf`` and ``spark-submit clearshelf/__main__.py``."""

from clearshelf.cli import main

if __name__ == "__main__":
    main()
