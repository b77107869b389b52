"""Command-line entry point."""

from textpulse.cli import main

main()
