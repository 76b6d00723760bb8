"""CLI entry point for ``python -m tiffin`` and ``spark-submit tiffin/__main__.py``."""

from tiffin.cli import main

if __name__ == "__main__":
    main()
