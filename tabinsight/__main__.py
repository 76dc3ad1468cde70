"""Entry point for ``python -m tabinsight`` and ``spark-submit``."""

from tabinsight.cli import main

main()
