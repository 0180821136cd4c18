"""Entry point for `python -m wardlink` and `spark-submit`."""

from wardlink.cli import main

if __name__ == "__main__":
    main()
