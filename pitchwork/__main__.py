"""Entry point for `python -m pitchwork JOB DATA_DIR` and `spark-submit`."""

import sys

from pitchwork.cli import main

if __name__ == "__main__":
    sys.exit(main())
