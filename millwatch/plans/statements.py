"""Reference SQL statements for validating query results with DuckDB."""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files("millwatch.plans") / "sql"
_USES_PREFIX = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the named query."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement over the tables in a data directory.

    A file declares its dependencies on its first line as ``-- uses: a b``. Each becomes a CTE.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_USES_PREFIX):
            for dependency in sql.splitlines()[0].removeprefix(_USES_PREFIX).split():
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
