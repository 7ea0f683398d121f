"""Entry point for ``python -m brewline``."""

import sys

from brewline.cli import main

if __name__ == "__main__":
    sys.exit(main())
