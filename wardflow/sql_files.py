"""Reference SQL queries that define each job's expected result.

Most jobs have a DuckDB query next to their code, in a file named after the job. It computes the result from
the source tables without regard for scale, and the tests compare the job's output against it. A query may
reference another file's result by that file's name.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def load_sql(name: str) -> str:
    """Load the query in ``<name>.sql`` with its dependencies prepended as CTEs."""
    return prepend_dependencies(SQL_FILES[name].read_text(encoding="utf-8"))


def prepend_dependencies(query: str) -> str:
    """Prepend a CTE for each SQL file that the query references."""
    dependencies = sorted(SQL_FILES.keys() & re.findall(r"\bFROM (\w+)", query))
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{load_sql(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
