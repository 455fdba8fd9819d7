"""Command-line entry point."""

from theragraph.cli import main

if __name__ == "__main__":
    main()
