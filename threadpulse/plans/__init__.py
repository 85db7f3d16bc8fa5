"""Query plans: each function takes a session and a folder of stored tables
and returns the query's DataFrame.  Streaming plans run their stream to the
end of the available input and return the resulting table.

``reference_sql(name)`` gives, for queries whose result SQL can state, an
independent DuckDB formulation over the raw tables (registered as views under
their table names); the tests compare each query with it.
"""

from __future__ import annotations

from importlib import resources

# Queries whose reference SQL works on the raw export through the shared
# ``comments`` view of validated rows.
_RAW_TABLE_QUERIES = {"comment_rejects"}


def _sql_text(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what query ``name`` returns."""
    body = _sql_text(name)
    if name in _RAW_TABLE_QUERIES or name.startswith(("metric_", "stage_", "path_")):
        return body
    return (f"WITH comments AS (\n{_sql_text('valid_comments')}\n)\n"
            f"SELECT * FROM (\n{body}\n) AS q")
