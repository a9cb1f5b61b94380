"""Entry point for `python -m firmline` and `spark-submit`."""

import sys

from firmline.cli import main

if __name__ == "__main__":
    sys.exit(main())
