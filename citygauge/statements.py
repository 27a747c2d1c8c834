"""Reference SQL queries, in the DuckDB dialect, for the results of some jobs.

The queries live in ``sql`` directories next to the job code. Each is both a concise specification
of a result and an independent check of it. A query can reference another by its file name.
"""

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def load_statement(name: str) -> str:
    """Return a self-contained query over the input tables, with its dependencies as CTEs."""
    *dependencies, _ = _resolve_dependencies(name)
    if not dependencies:
        return SQL_FILES[name].read_text()
    ctes = ",\n".join(
        f"{cte} AS (\n{SQL_FILES[cte].read_text()})" for cte in (*dependencies, name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    sources = re.findall(r"(?:FROM|JOIN) (\w+)", SQL_FILES[name].read_text())
    dependencies = [
        dep
        for source in sources
        if source in SQL_FILES
        for dep in _resolve_dependencies(source)
    ]
    return list(dict.fromkeys([*dependencies, name]))
