"""Entry point for `python -m closebook` and for `spark-submit`."""

import sys

from closebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
