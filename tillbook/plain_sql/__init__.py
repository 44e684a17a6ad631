"""Simple DuckDB SQL reference implementations of each query, used by tests to verify results.

A query's SQL is stored next to its code, at `<package>/sql/<query>.sql`. It may start with a `-- with: <names>`
directive, which includes the common table expressions (CTEs) from the named files in this directory.
"""

import re
from importlib.resources import files


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs named in the statement's `-- with:` directive, so it can run standalone."""
    directive = re.match(r"-- with: (.*)", statement)
    if not directive:
        return statement
    ctes = ",\n".join(
        (files(__name__) / f"{name}.sql").read_text("utf-8")
        for name in directive[1].split(", ")
    )
    return f"WITH\n{ctes}SELECT * FROM (\n{statement})"


def statements(package: str) -> dict[str, str]:
    """Load a package's runnable SQL statements, keyed by query name."""
    sql_files = sorted((files(package) / "sql").iterdir(), key=lambda path: path.name)
    return {
        path.name.removesuffix(".sql"): with_shared_ctes(path.read_text("utf-8"))
        for path in sql_files
    }
