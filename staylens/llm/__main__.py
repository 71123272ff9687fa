"""Entry point for the corpus jobs: ``python -m staylens.llm JOB --data-dir DATA``."""

from staylens.cli import main
from staylens.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
