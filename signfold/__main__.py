"""Entry point for ``python -m signfold`` and for ``spark-submit``."""

import sys

from signfold.cli import main

if __name__ == "__main__":
    sys.exit(main())
