"""CLI entry point. Run ``python -m earshot`` or pass this file to ``spark-submit``."""

from earshot.cli import main

if __name__ == "__main__":
    main()
