"""CLI entry point for ``python -m loadloom``."""

from loadloom.cli import main

if __name__ == "__main__":
    main()
