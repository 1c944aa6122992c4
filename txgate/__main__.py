"""Entry point for `python -m txgate` and for `spark-submit`."""

from txgate.cli import main

if __name__ == "__main__":
    main()
