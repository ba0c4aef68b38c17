"""Reference implementations of the queries in DuckDB SQL over the raw tables, used as a test oracle and specification.

Each file contains one statement, which can reference any other statement by its file name.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_files() -> dict[str, str]:
    sql_paths = [
        path for path in files(__name__).iterdir() if path.name.endswith(".sql")
    ]
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sql_paths
    }


def names() -> list[str]:
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained statement over the raw tables, with its dependencies inlined as CTEs."""
    ctes = [
        f"{dependency} AS (\n{_load_sql_files()[dependency]})"
        for dependency in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    sources = dict.fromkeys(
        re.findall(r"\b(?:FROM|JOIN|UNPIVOT)\s+(\w+)", _load_sql_files()[name])
    )
    return [
        dependency
        for source in sources
        if source in _load_sql_files()
        for dependency in _resolve_dependencies(source)
    ] + [name]
