"""Entry point for ``python -m presslake`` and ``spark-submit``."""

import sys

from presslake.cli import main

sys.exit(main())
