"""``python -m tripworks``: see :mod:`tripworks.cli`."""

import sys

from tripworks.cli import main

sys.exit(main())
