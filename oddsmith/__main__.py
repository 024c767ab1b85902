"""CLI entry point. Run ``python -m oddsmith --help`` to list the commands."""

from oddsmith.cli import main

main()
