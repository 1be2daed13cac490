"""Entry point for ``python -m playledger``; see :mod:`playledger.cli`."""

import sys

from playledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
