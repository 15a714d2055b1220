"""Entry point for ``python -m portpulse`` and ``spark-submit``."""

from portpulse.cli import main

if __name__ == "__main__":
    main()
