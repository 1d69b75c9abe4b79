"""Command-line entry point."""

from readflow.cli import main

if __name__ == "__main__":
    main()
