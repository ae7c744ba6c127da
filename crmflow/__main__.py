"""Entry point for ``python -m crmflow`` and ``spark-submit``."""

from crmflow.cli import main

if __name__ == "__main__":
    main()
