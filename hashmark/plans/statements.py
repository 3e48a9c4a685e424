"""Reference DuckDB statements, stored next to the queries, that define their expected results.

A statement reads the landing tables as views. It can declare dependencies on other statements with
a line such as ``-- uses: build_crosswalk, season_totals``.
"""

from collections.abc import Mapping
from pathlib import Path

SQL_DIR = Path(__file__).parent

_DEPENDENCY_PREFIX = "-- uses:"


def load(*sql_dirs: Path) -> dict[str, str]:
    """Recursively read the ``.sql`` files in ``sql_dirs`` and return their text by file stem."""
    files = (file for sql_dir in sql_dirs for file in sorted(sql_dir.rglob("*.sql")))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def resolve_dependency_order(name: str, statements: Mapping[str, str]) -> list[str]:
    """Return a statement's transitive dependencies in topological order, followed by ``name``."""
    lines = (
        line
        for line in statements[name].splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    )
    direct_deps = [
        dep.strip()
        for line in lines
        for dep in line.removeprefix(_DEPENDENCY_PREFIX).split(",")
    ]
    all_deps = [
        step
        for dep in direct_deps
        for step in resolve_dependency_order(dep, statements)
    ]
    return list(dict.fromkeys([*all_deps, name]))


def expand_statement(name: str, statements: Mapping[str, str]) -> str:
    """Build a self-contained query with the statement and its dependencies as materialized CTEs."""
    ctes = (
        f"{step} AS MATERIALIZED (\n{statements[step]})"
        for step in resolve_dependency_order(name, statements)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
