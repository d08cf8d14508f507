"""CLI entry point for `python -m lyricmill` and spark-submit."""

from lyricmill.cli import main

if __name__ == "__main__":
    main()
