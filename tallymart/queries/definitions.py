"""Reference SQL for the queries, in the DuckDB dialect.

The statements favour readability over performance, and the tests validate the Spark results against
them. In a SQL file, ``{{name}}`` inlines the file of that name as a subquery.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def load_query_sql(name: str) -> str:
    """Load a query's SQL, recursively expanding includes so that it depends only on the input tables."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_query_sql(match[1])})", template
    )
