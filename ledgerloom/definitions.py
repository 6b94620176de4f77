"""Reference definitions of the queries in DuckDB SQL.

Each query expressible in SQL has a file of the same name in the `sql` directory next to its code.
The definitions favour clarity over scalability, and the tests validate each query against them.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_CTES_PATH = _PACKAGE_DIR / "sources" / "sql" / "terms.sql"


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs to a query to form one statement over the data directory's tables."""
    return f"WITH\n{_SHARED_CTES_PATH.read_text()}SELECT * FROM (\n{sql}\n)"


def load_sql_definitions() -> dict[str, str]:
    """Load the SQL definitions, keyed by query name."""
    paths = sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    return {
        path.stem: with_shared_ctes(path.read_text())
        for path in paths
        if path != _SHARED_CTES_PATH
    }
