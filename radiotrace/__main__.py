"""CLI entry point for ``python -m radiotrace`` and spark-submit."""

from radiotrace.cli import main

if __name__ == "__main__":
    main()
