"""Entry point for ``python -m hashmark`` and for ``spark-submit``."""

import sys

from hashmark.cli import main

sys.exit(main())
