"""Entry point for `python -m crossfoot`."""

from crossfoot.cli import main

raise SystemExit(main())
