"""CLI entry point for `python -m ledgerkit` and application file for `spark-submit`."""

from ledgerkit.cli import main

if __name__ == "__main__":
    main()
