"""Reference DuckDB queries over the input tables that specify each job's output with default settings.

The queries in ``sql/`` favour clarity over performance: they explode periods into days and use unoptimised joins. They
share no logic with the jobs, and the tests compare the results of the two.

A ``-- uses: a, b`` line includes other queries as CTEs with those names. An ``{a}`` placeholder inlines a query, so
its table references resolve to the enclosing query's CTEs instead of the default definitions.
"""

import re
from collections.abc import Collection
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")
_CTE_NAME_PATTERN = re.compile(r"(\w+) AS \(")


def has_specification(name: str) -> bool:
    """Return whether a job has a SQL specification."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def render_specification(name: str, existing_tables: Collection[str] = ()) -> str:
    """Render a specification as a single query that depends only on the input tables and ``existing_tables``."""
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        sql = (_SQL_FOLDER / f"{table}.sql").read_text(encoding="utf-8")
        for dependency in ", ".join(_USES_PATTERN.findall(sql)).split(", "):
            if dependency and dependency not in (*ctes, *existing_tables):
                add_cte(dependency)
        ctes[table] = _PLACEHOLDER_PATTERN.sub(
            lambda match: render_specification(
                match[1], _CTE_NAME_PATTERN.findall(sql)
            ),
            sql,
        )

    add_cte(name)
    cte_sql = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
