"""Run one corpus job from the command line: ``python -m clearshelf.llm --help``."""

from clearshelf.cli import main
from clearshelf.jobs import discover_jobs
from clearshelf.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
