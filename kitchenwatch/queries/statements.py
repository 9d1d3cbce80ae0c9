"""Reference DuckDB SQL statements used to test the results of the exact queries.

Each is a file in ``sql/`` that reads the input tables as views or references other files by name.
"""

import re
from importlib import resources

_FOLDER = resources.files(__package__) / "sql"


def list_statement_names() -> set[str]:
    return {entry.name.removesuffix(".sql") for entry in _FOLDER.iterdir()}


def load_statement(name: str) -> str:
    """Load the named SQL statement with its dependencies resolved."""
    return prepend_dependencies(_read_sql(name))


def prepend_dependencies(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as CTEs."""
    statement_names, ctes = list_statement_names(), {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in statement_names and name not in ctes:
                collect_dependencies(_read_sql(name))
                ctes[name] = f"{name} AS MATERIALIZED (\n{_read_sql(name)})"

    collect_dependencies(query)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query})" if ctes else query
    )


def _read_sql(name: str) -> str:
    return (_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
