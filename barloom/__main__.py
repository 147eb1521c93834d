"""Entry point for ``python -m barloom <job> ...``."""

from barloom.cli import main

raise SystemExit(main())
