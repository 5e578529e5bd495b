"""Entry point for `python -m tallyworth` and `spark-submit`."""

from tallyworth.cli import main

if __name__ == "__main__":
    main()
