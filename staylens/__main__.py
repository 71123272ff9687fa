"""Entry point for ``python -m staylens JOB --data-dir FOLDER`` and ``spark-submit``."""

from staylens.cli import main

if __name__ == "__main__":
    main()
