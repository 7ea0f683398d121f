"""Load the reference SQL definitions of the queries, written in DuckDB's dialect.

The definitions favor clarity over scalability and share no logic with the Spark jobs, so they
serve as both an independent correctness check and documentation.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

from brewline.sources.dataset import ALL_RECORDS

_OPERATORS = Path(__file__).parent / "operators"


def get_definition_path(query: Callable[..., object]) -> Path:
    """Return the path of ``<query name>.sql`` next to the query's module. It may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def load_sql_definition(query: Callable[..., object]) -> str:
    """Load the SQL definition of ``query`` as a single statement over the stored tables."""
    return with_parsed_views(get_definition_path(query).read_text(encoding="utf-8"))


def with_parsed_views(sql: str) -> str:
    """Add CTEs for any ``checked_lines`` and ``typed_<table>`` views that ``sql`` references."""
    template = (_OPERATORS / "typed_records.sql").read_text(encoding="utf-8")
    views = {
        f"typed_{table}": template.replace("$records", table) for table in ALL_RECORDS
    }
    views["checked_lines"] = (_OPERATORS / "checked_lines.sql").read_text(
        encoding="utf-8"
    )
    ctes = [
        f"{name} AS MATERIALIZED (\n{view})"
        for name, view in views.items()
        if name in sql
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql
