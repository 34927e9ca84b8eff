from postloom.catalog import get_jobs_for_area
from postloom.cli import main

if __name__ == "__main__":
    main(jobs=get_jobs_for_area("llm"))
