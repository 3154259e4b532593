"""`python -m padron.llm <job> ...` runs a corpus job."""

from padron.cli import main
from padron.llm import jobs

if __name__ == "__main__":
    main(packages=[jobs])
