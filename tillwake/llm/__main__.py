"""``python -m tillwake.llm``: run a corpus job from the command line."""

from tillwake.cli import main
from tillwake.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
