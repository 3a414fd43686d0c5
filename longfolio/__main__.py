"""CLI entry point. Run ``python -m longfolio --help`` to list the commands."""

from longfolio.cli import main

if __name__ == "__main__":
    main()
