"""Reference implementations of the plans in plain DuckDB SQL over the input tables.

The queries favour readability over speed, and the tests compare plan outputs against them.
A file may start with ``-- uses: a, b`` to reference other queries as tables.
"""

from importlib import resources

_DEPENDENCY_PREFIX = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Build a self-contained query with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    _collect_query_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_query_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if sql.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            _collect_query_dependencies(dependency.strip(), ctes)
    ctes.setdefault(name, sql)
