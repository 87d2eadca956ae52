"""Reference DuckDB SQL for each query, used as documentation and to verify results in tests.

Each package stores its definitions in a sql directory. A '-- uses: a, b AS c' line declares a
file's dependencies. Shared steps select from placeholder names that the caller binds with AS.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def get_definition_sql(name: str, in_scope: frozenset[str] = frozenset()) -> str:
    """Return the named definition as a self-contained SQL statement over the source tables."""
    return prepend_definitions(_SQL_FILES[name].read_text(encoding="utf-8"), in_scope)


def prepend_definitions(sql: str, in_scope: frozenset[str] = frozenset()) -> str:
    """Prepend a statement's dependencies as CTEs, reusing any that are already in scope."""
    ctes = []
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            name, _, alias = dependency.partition(" AS ")
            if alias or name not in in_scope:
                cte_sql = (
                    f"FROM {name}"
                    if name in in_scope
                    else get_definition_sql(name, in_scope)
                )
                ctes.append(f"{alias or name} AS (\n{cte_sql})")
                in_scope |= {alias or name}
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql
