"""Load the reference SQL statements that define expected query results independently of Spark.

A ``-- uses: a, b`` header includes ``shared/a.sql`` and ``shared/b.sql`` as CTEs.
Each CTE is named after its file unless a ``-- defines:`` header overrides the name, so a rule can be
defined once and applied to stored, topic or raw data.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Return a query's full SQL over the raw tables, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def load_with_dependencies(file_stem: str) -> str:
        sql = (_SQL_DIR / f"{file_stem}.sql").read_text(encoding="utf-8")
        for dependency in _parse_header(sql, "uses"):
            shared_sql = load_with_dependencies(f"shared/{dependency}")
            ctes.setdefault(
                (_parse_header(shared_sql, "defines") or [dependency])[0], shared_sql
            )
        return sql

    body = load_with_dependencies(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})" if ctes else body


def _parse_header(sql: str, keyword: str) -> list[str]:
    match = re.search(rf"^-- {keyword}: (.+)$", sql, re.MULTILINE)
    return match[1].split(", ") if match else []
