"""Reference SQL queries that define the expected job output, in the DuckDB dialect.

Each package stores them in its ``sql`` directory, one file per job. They are written for clarity,
not for scale, and the test suite validates the jobs against them. A ``-- include A B`` directive
expands to the comma-separated contents of ``A.sql`` and ``B.sql``, which mostly contain CTEs.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"^-- include ([\w ]+)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the job ``name`` has a reference SQL query."""
    return name in _find_sql_files()


def definition(name: str) -> str:
    """Return the SQL for the job ``name``, which queries views named after the input tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: ",\n".join(map(definition, match.group(1).split())), sql
    )
