"""Reference SQL queries that the tests use to validate job results.

Each deterministic job has a file of the same name in the ``sql`` directory next to its code. The queries
are written for DuckDB and favor clarity over performance. They select from the input tables or reference
other queries by name.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_TABLE_NAME_PATTERN = re.compile(r"(?:FROM|JOIN) (\w+)")


def load_sql_definitions() -> dict[str, str]:
    """Return self-contained queries keyed by name, with their dependencies included as CTEs."""
    statements = {
        file.stem: file.read_text(encoding="utf-8").strip()
        for file in sorted(_PACKAGE_DIR.rglob("sql/*.sql"))
    }
    dependencies = {
        name: sorted(statements.keys() & _TABLE_NAME_PATTERN.findall(sql))
        for name, sql in statements.items()
    }

    cte_order: dict[str, list[str]] = {}
    for name in TopologicalSorter(dependencies).static_order():
        cte_order[name] = list(
            dict.fromkeys(cte for dep in dependencies[name] for cte in cte_order[dep])
        ) + [name]

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{statements[cte]}\n)" for cte in cte_order[name]
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in statements}
