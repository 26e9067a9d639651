"""Batch jobs, grouped by domain. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that persist tables also take ``output_dir``; without it they write to a new directory under
``spark.checkpoint.dir``. Where a job's result can be expressed in plain SQL, a ``.sql`` file named after
the job sits next to its module, in DuckDB's dialect, and the tests validate the job against it.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's DuckDB reference query, or None if it has none."""
    path = Path(inspect.getfile(inspect.unwrap(job))).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
