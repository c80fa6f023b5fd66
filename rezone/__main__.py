"""CLI entry point for ``python -m rezone``."""

from rezone.cli import main

if __name__ == "__main__":
    main()
