"""Entry point for ``python -m balancete.llm``, which lists and runs the text jobs."""

from balancete.cli import main
from balancete.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, program="balancete.llm")
