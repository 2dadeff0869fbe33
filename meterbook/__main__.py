"""Entry point for `python -m meterbook` and spark-submit."""

from meterbook.cli import main

main()
