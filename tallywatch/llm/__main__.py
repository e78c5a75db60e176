"""Run a corpus job from the command line."""

from tallywatch.cli import main
from tallywatch.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
