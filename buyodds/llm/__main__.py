"""Run a corpus job: ``python -m buyodds.llm JOB --input FOLDER --output FOLDER``."""

from buyodds.cli import main
from buyodds.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
