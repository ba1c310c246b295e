"""Entry point for ``python -m loglathe`` and for ``spark-submit``."""

from loglathe.cli import main

main()
