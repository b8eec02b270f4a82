"""Run a corpus job from the command line: `python -m admart.llm --help`."""

from admart.catalog import discover_jobs
from admart.cli import main
from admart.llm import jobs

if __name__ == "__main__":
    raise SystemExit(main(jobs=discover_jobs(jobs)))
