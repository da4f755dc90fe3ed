"""Entry point for ``python -m tidemill`` and application script for ``spark-submit``."""

from tidemill.cli import main

if __name__ == "__main__":
    main()
