"""Reference SQL for validating query results with DuckDB.

Each query's SQL is in `sql/<query name>.sql` next to its module. The statements are written for
clarity, not for scale. They read a capture's tables as views, with the session time zone set to
UTC, and may reference the relations defined in `operators/sql` by name.
"""

import re
from collections.abc import Callable
from importlib.resources import files

# In dependency order: each relation may reference earlier ones.
_SHARED_RELATIONS = (
    "decoded_payloads",
    "silver_events",
    "complete_events",
    "cleaned_events",
    "first_deliveries",
    "current_pages",
    "current_funnel",
    "current_devices",
    "view_steps",
)


def get_equivalent_sql(query: Callable) -> str | None:
    """Return self-contained reference SQL for a query function, or None if it has none."""
    package = query.__module__.rpartition(".")[0]
    return load_packaged_sql(package, query.__name__) if package else None


def load_packaged_sql(package: str, name: str) -> str | None:
    """Load a package's SQL file with its shared relations as CTEs, or return None if missing."""
    sql_file = files(package) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    sql = sql_file.read_text(encoding="utf-8")
    ctes = []
    for relation in reversed(_SHARED_RELATIONS):
        if re.search(rf"\b{relation}\b", " ".join([sql, *ctes])):
            cte_file = files("cartwake.operators") / "sql" / f"{relation}.sql"
            ctes.insert(0, f"{relation} AS (\n{cte_file.read_text(encoding='utf-8')})")
    if not ctes:
        return sql
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})"
