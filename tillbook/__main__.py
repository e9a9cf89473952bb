"""Entry point for ``python -m tillbook``."""

import sys

from tillbook.cli import main

sys.exit(main())
