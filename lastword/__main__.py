"""Entry point for `python -m lastword` and for spark-submit."""

from lastword.cli import main

if __name__ == "__main__":
    main()
