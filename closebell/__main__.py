"""Command-line entry point: ``python -m closebell --help``."""

from closebell.cli import main

main()
