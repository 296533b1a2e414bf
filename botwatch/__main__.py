"""Entry point for `python -m botwatch` and `spark-submit`."""

from botwatch.cli import main

if __name__ == "__main__":
    main()
