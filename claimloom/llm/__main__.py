"""Command-line entry point: `python -m claimloom.llm JOB --input FOLDER --output FOLDER`."""

from claimloom.catalog import jobs_of
from claimloom.cli import main

if __name__ == "__main__":
    main(jobs=jobs_of("claimloom.llm.jobs"))
