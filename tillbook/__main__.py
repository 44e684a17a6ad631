"""CLI entry point for `python -m tillbook` and `spark-submit tillbook/__main__.py`."""

from tillbook.cli import main

raise SystemExit(main())
