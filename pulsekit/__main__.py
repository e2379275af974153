"""``python -m pulsekit``: run one job from the command line."""

import sys

from pulsekit.cli import main

sys.exit(main())
