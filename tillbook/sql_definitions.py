"""Reference implementations of the jobs in DuckDB SQL, so that tests can compare two independent results.

A job's definition is ``sql/<job>.sql`` in the job's own package and reads the input tables by name. An
``-- include <name>`` line expands to the shared common table expressions in ``operators/sql/<name>.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "operators" / "sql"
_INCLUDE_PATTERN = re.compile(r"^-- include (\w+)$", re.MULTILINE)


def load_sql_definition(job: Callable) -> str | None:
    """Return a job's reference SQL, or None if it has none because its result can't be expressed in SQL."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(_SHARED_SQL_DIR / f"{match[1]}.sql"),
        path.read_text(encoding="utf-8"),
    )
