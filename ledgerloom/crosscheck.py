"""Reference DuckDB SQL for cross-checking query results on a second engine.

Each statement is stored in the `sql` directory next to its query. A `${name}` placeholder inlines another statement.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL statement."""
    return name in _SQL_FILES


def build_sql(name: str) -> str:
    """Return the named SQL statement with its dependencies inlined. It expects views named after the input tables."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {dependency: build_sql(dependency) for dependency in template.get_identifiers()}
    )
