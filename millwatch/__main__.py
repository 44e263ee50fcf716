"""The entry point for ``python -m millwatch`` and for spark-submit."""

from millwatch.cli import main

if __name__ == "__main__":
    main()
