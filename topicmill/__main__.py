"""CLI entry point for ``python -m topicmill`` and ``spark-submit``."""

from topicmill.cli import main

main()
