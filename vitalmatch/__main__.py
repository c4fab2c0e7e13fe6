"""Run a job with ``python -m vitalmatch`` or ``spark-submit``."""

from vitalmatch.cli import main

main()
