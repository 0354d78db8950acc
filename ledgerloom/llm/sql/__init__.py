"""Plain DuckDB SQL reference implementations of some corpus jobs. They assume tables with unique ids."""

from importlib import resources


def read_job_sql(job: str) -> str | None:
    """Return the contents of `<job>.sql`, or None if the file does not exist."""
    file = resources.files(__name__) / f"{job}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None
