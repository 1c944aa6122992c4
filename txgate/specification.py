"""DuckDB reference queries that specify each job's output, stored in `sql/` next to the job.

They favor clarity over speed and serve as documentation and as the test oracle.
"""

from collections.abc import Callable
from importlib.resources import files


def with_shared_relations(query: str) -> str:
    """Make a query self-contained by prepending the CTEs in `shared_relations.sql`."""
    shared_ctes = (
        files("txgate").joinpath("shared_relations.sql").read_text(encoding="utf-8")
    )
    return f"WITH RECURSIVE\n{shared_ctes}\nSELECT * FROM (\n{query}\n)"


def get_job_sql(job: Callable) -> str | None:
    """Return a job's reference query over views named after the tables, or None if it has none."""
    package = job.__module__.rpartition(".")[0]
    file = files(package).joinpath("sql").joinpath(f"{job.__name__}.sql")
    return (
        with_shared_relations(file.read_text(encoding="utf-8"))
        if file.is_file()
        else None
    )
