"""Reference SQL definitions of the queries.

Each query that can be expressed in SQL has a ``sql/<query name>.sql`` file next to its module. The file
is a reference implementation in DuckDB's dialect, written for clarity rather than performance, and the
tests compare its result with the query's. A ``${name}`` placeholder expands to the shared fragment
``sql/<name>.sql`` from any package.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_FRAGMENT = re.compile(r"\$\{(\w+)\}")


def sql_definition(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_sql_fragments(path) if path.exists() else None


def _expand_sql_fragments(path: Path) -> str:
    def resolve_fragment(match: re.Match) -> str:
        (fragment_path,) = Path(__file__).parent.glob(f"*/sql/{match[1]}.sql")
        return _expand_sql_fragments(fragment_path)

    return _FRAGMENT.sub(resolve_fragment, path.read_text(encoding="utf-8").strip())
