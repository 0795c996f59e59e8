"""Entry point for `python -m catchment` and `spark-submit`."""

import sys

from catchment.cli import main

if __name__ == "__main__":
    sys.exit(main())
