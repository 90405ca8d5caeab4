"""Reference DuckDB SQL for validating query results against a second engine.

Each statement is stored in the ``sql`` directory next to its query. ``{{name}}`` includes the contents of
``name.sql``, and ``{{name argument}}`` also substitutes the argument for ``$input``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+) ?([\w.$]*)\}\}")


def has_expected_sql(name: str) -> bool:
    """Check whether reference SQL exists for ``name``. Approximate and model-based queries have none."""
    return name in _SQL_FILES


def load_expected_sql(name: str) -> str:
    """Load the reference SQL for ``name`` with its includes expanded."""
    return expand_includes(_SQL_FILES[name].read_text(encoding="utf-8").strip())


def expand_includes(sql: str) -> str:
    """Recursively expand the includes in a SQL statement."""
    return _INCLUDE_PATTERN.sub(
        lambda match: load_expected_sql(match[1]).replace("$input", match[2]), sql
    )
