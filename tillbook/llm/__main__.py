"""CLI entry point. Run with ``python -m tillbook.llm``, or pass this file to ``spark-submit``."""

from tillbook.llm.cli import main

if __name__ == "__main__":
    main()
