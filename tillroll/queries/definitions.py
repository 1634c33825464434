"""Reference SQL for the query results, written in DuckDB's dialect against the source table names.

The definitions favor clarity over scalability. A file declares its dependencies on other definitions
with a ``-- uses: first, second`` line. To evaluate another definition against different source rows,
inline it with ``{{name}}`` in a scope where the source table's name is shadowed.
"""

import re
from pathlib import Path

SQL_FILES = {file.stem: file for file in sorted(Path(__file__).parent.glob("*/*.sql"))}


def sql_definition(name: str) -> str:
    """Return a self-contained SQL statement for the named result, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = SQL_FILES[name].read_text(encoding="utf-8")
    ctes = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {
        name: re.sub(r"\{\{(\w+)\}\}", lambda match: sql_definition(match[1]), sql)
    }
