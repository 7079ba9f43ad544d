"""Entry point for ``python -m exitcast`` and for ``spark-submit``."""

from exitcast.cli import main

if __name__ == "__main__":
    main()
