"""Reference DuckDB SQL for the expected results of the predefined queries.

Each `sql/<query>.sql` favors simplicity over scalability and runs on views named after the tables. The tests compare
each query against its reference SQL. A `{{name}}` placeholder expands to the contents of `sql/shared/<name>.sql`.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files("blocklag.queries") / "sql"


def list_queries_with_expected_sql() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )


def load_expected_sql(query_name: str) -> str:
    """Load the query's reference SQL as a single statement with all includes expanded."""
    return _expand_sql_includes((_SQL_FOLDER / f"{query_name}.sql").read_text())


def _expand_sql_includes(sql: str) -> str:
    def load_include(placeholder: re.Match[str]) -> str:
        return _expand_sql_includes(
            (_SQL_FOLDER / "shared" / f"{placeholder[1]}.sql").read_text().strip()
        )

    return re.sub(r"\{\{(\w+)\}\}", load_include, sql)
