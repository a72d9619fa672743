"""Reference implementations of the queries in plain SQL.

Each package keeps DuckDB statements in its ``sql`` directory. They define a job's expected output
as simply as possible, ignoring scalability, and the tests compare the Spark jobs against them. A
statement reads the sources as views of the same name, and may include other statements:

* ``${name}`` expands to the named statement, in parentheses;
* ``${name: value}`` does the same, substituting ``value`` for its ``$1``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)(?:: ([^}]+))?\}")
_COMMENT_LINE_PATTERN = re.compile(r"^\s*--.*\n", re.MULTILINE)


def statement_names() -> set[str]:
    """Return the names of all statements, including fragments used only by other statements."""
    return set(_find_sql_files())


@cache
def statement(name: str) -> str:
    """Load a SQL statement and recursively expand its placeholders."""
    sql = _COMMENT_LINE_PATTERN.sub(
        "", _find_sql_files()[name].read_text(encoding="utf-8")
    ).strip()
    return _PLACEHOLDER_PATTERN.sub(
        lambda m: f"({statement(m[1]).replace('$1', m[2] or '')})", sql
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
