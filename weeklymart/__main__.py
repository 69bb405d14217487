"""Entry point for `python -m weeklymart` and `spark-submit`."""

from weeklymart.cli import main

if __name__ == "__main__":
    main()
