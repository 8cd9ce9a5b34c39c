"""Load the DuckDB reference queries that are stored next to the jobs and independently define their results.

A statement declares its dependencies in a ``-- uses:`` header. A statement with a ``-- replaces:`` header shadows
the named input table in the statements listed after it.
"""

import re
from pathlib import Path


def find_statement_files(*folders: Path) -> dict[str, Path]:
    """Map statement names to the SQL files in the jobs package and any additional ``folders``."""
    return {
        path.stem: path
        for folder in (Path(__file__).parent, *folders)
        for path in folder.rglob("*.sql")
    }


def build_statement(name: str, *folders: Path) -> str:
    """Build a single query over the input tables, with ``<name>.sql`` and its dependencies as CTEs."""
    paths, ctes = find_statement_files(*folders), {}

    def add_cte(statement_name: str) -> None:
        if statement_name not in ctes:
            sql = paths[statement_name].read_text()
            for dependency in _parse_header_field(sql, "uses"):
                add_cte(dependency)
            (alias,) = _parse_header_field(sql, "replaces") or [statement_name]
            ctes[statement_name] = f"{alias} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _parse_header_field(sql: str, field: str) -> list[str]:
    return [
        name
        for line in re.findall(rf"^-- {field}: (.+)$", sql, re.MULTILINE)
        for name in line.split(", ")
    ]
