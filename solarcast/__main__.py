"""Entry point for `python -m solarcast` and `spark-submit`."""

from solarcast.cli import main

if __name__ == "__main__":
    main()
