"""CLI entry point for `python -m bistrolake` and `spark-submit`."""

import sys

from bistrolake.cli import main

if __name__ == "__main__":
    sys.exit(main())
