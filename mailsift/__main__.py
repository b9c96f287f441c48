"""Entry point for ``python -m mailsift``."""

import sys

from mailsift.cli import main

sys.exit(main())
