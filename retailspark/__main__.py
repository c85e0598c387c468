"""Entry point for ``python -m retailspark`` and ``spark-submit``."""

from retailspark.cli import main

if __name__ == "__main__":
    main()
