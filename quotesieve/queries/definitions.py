"""Reference SQL definitions of the queries, in DuckDB's dialect and using the queries' default dates.

They favour readability over performance and share no code with the Spark jobs, which are tested against them.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a SQL definition. Queries that unzip files, parse pages or fit models have none."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Load ``sql/<name>.sql``, recursively expanding each ``{{other}}`` placeholder into a subquery."""
    statement = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql_definition(match[1])}\n)",
        statement,
    )
