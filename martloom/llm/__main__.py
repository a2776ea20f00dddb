"""``python -m martloom.llm <job> [options]``: the corpus queries on the library's command line."""

from martloom.cli import main
from martloom.llm.queries import JOBS
from martloom.llm.tables import CORPUS_COLUMNS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS}, tables=CORPUS_COLUMNS)
