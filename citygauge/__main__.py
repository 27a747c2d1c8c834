"""Entry point for ``python -m citygauge`` and ``spark-submit``."""

from citygauge.cli import main

if __name__ == "__main__":
    main()
