"""Entry point for `python -m wordfall` and for spark-submit."""

from wordfall.cli import main

if __name__ == "__main__":
    main()
