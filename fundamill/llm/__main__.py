"""`python -m fundamill.llm JOB --data-dir FOLDER` runs one of the jobs in `queries`."""

import inspect

from fundamill.cli import main
from fundamill.llm import queries

if __name__ == "__main__":
    functions = inspect.getmembers(queries, inspect.isfunction)
    jobs = {
        name: job
        for name, job in functions
        if "data_dir" in inspect.signature(job).parameters
    }
    main(offered=jobs)
