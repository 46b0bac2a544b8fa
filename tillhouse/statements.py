"""Reference SQL implementations of the queries, in DuckDB's dialect.

They are stored in the `sql` folders next to the queries. They favour clear correctness over speed, and the
tests compare query results against them. A first line `-- uses: a, b` includes other statements as CTEs.
"""

from pathlib import Path

USES_DIRECTIVE = "-- uses:"


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def statement(name: str) -> str:
    """Return the named SQL statement with all of its dependencies included as CTEs."""
    sql_files = _find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        first_line = sql.partition("\n")[0]
        if first_line.startswith(USES_DIRECTIVE):
            for dependency in first_line.removeprefix(USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
