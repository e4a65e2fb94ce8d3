"""CLI entry point for `python -m scorebox` and spark-submit."""

from scorebox.cli import main

if __name__ == "__main__":
    main()
