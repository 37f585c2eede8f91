"""DuckDB SQL reference implementations of each exact query, used to verify the Spark code independently.

Each query is defined in ``sql/<name>.sql`` in its package. The SQL is written for clarity rather than scale,
and may reference the shared CTEs in ``sources/sql``, each of which is named after its file.
"""

import re
from importlib.resources import files

PACKAGES = ("plans", "audits", "reports", "streaming", "models")


def _read_statements(package: str) -> dict[str, str]:
    scripts = files("tallyhouse").joinpath(package, "sql").iterdir()
    return {
        script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
        for script in scripts
    }


def _resolve_dependencies(sql: str, shared_ctes: dict[str, str]) -> dict[str, str]:
    """Return the shared CTEs a statement depends on, directly or transitively, in topological order."""
    dependencies = {}
    for name in sorted(
        shared_ctes.keys() & set(re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql))
    ):
        dependencies |= _resolve_dependencies(shared_ctes[name], shared_ctes) | {
            name: shared_ctes[name]
        }
    return dependencies


def build_sql_queries() -> dict[str, str]:
    """Return the full SQL statement for each query name. The SQL expects a data folder's tables as views."""
    shared_ctes = _read_statements("sources")
    queries = {}
    for package in PACKAGES:
        for name, sql in sorted(_read_statements(package).items()):
            ctes = ",\n".join(
                f"{cte_name} AS (\n{body})"
                for cte_name, body in _resolve_dependencies(sql, shared_ctes).items()
            )
            queries[name] = f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
    return queries
