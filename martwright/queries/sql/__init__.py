"""DuckDB SQL reference implementations of the queries, used to independently validate the Spark code.

Each ``<name>.sql`` is a single SELECT over the raw inputs and other statements in this folder, which
it references as tables. The statements omit hash columns and load timestamps, and compute exact
values where the Spark query uses an approximation.
"""

import re
from collections.abc import Collection
from importlib.resources import files

_STATEMENTS = {
    path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
    for path in files(__name__).iterdir()
    if path.name.endswith(".sql")
}
_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def build_statement(name: str, given: Collection[str] = ()) -> str:
    """Build the named statement with its dependencies as CTEs, skipping the existing tables listed in ``given``."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{_STATEMENTS[cte_name]})"
        for cte_name in _resolve_dependencies(name, given)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, given: Collection[str]) -> list[str]:
    direct_deps = (
        table
        for table in _TABLE_NAME.findall(_STATEMENTS[name])
        if table in _STATEMENTS and table not in given
    )
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for table in direct_deps
                    for dep in _resolve_dependencies(table, given)
                ),
                name,
            ]
        )
    )
