"""DuckDB reference queries that define each job's expected output over the recorded feeds.

``<job>.sql`` is the batch equivalent of the streaming job, and the tests compare their results.
The shared queries in ``inputs`` parse the raw lines. Jobs that use approximation, machine
learning or wall-clock time have no reference query.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _load_statements(folder: str = "") -> dict[str, str]:
    entries = (
        entry for entry in files(__name__).joinpath(folder).iterdir() if entry.is_file()
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8").strip()
        for entry in sorted(entries, key=lambda entry: entry.name)
        if entry.name.endswith(".sql")
    }


def list_jobs_with_sql() -> list[str]:
    return list(_load_statements())


def build_equivalent_sql(job_name: str) -> str:
    """Build a self-contained query for a job, reading each feed from a table of the same name."""
    return _with_input_ctes(_load_statements()[job_name], _load_statements("inputs"))


def _with_input_ctes(query: str, input_queries: dict[str, str]) -> str:
    dependencies = [name for name in input_queries if re.search(rf"\b{name}\b", query)]
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{name} AS (\n{_with_input_ctes(input_queries[name], input_queries)}\n)"
        for name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)"
