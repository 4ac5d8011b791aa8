"""``python -m fornada``: see ``fornada.cli``."""

import sys

from fornada.cli import main

sys.exit(main())
