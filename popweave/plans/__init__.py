"""Jobs: compositions of operators over the landed tables and text files.

``expected_sql(name)`` returns the DuckDB SQL, kept in ``plans/sql``, that
states what the job of that name returns over the same tables; the tests
compare each job with it.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    """The SQL stating the rows the job ``name`` returns. ``{part}`` stands for the text
    of ``plans/sql/parts/part.sql``, which several statements share."""

    def whole(path: Path) -> str:
        part = lambda found: whole(SQL_DIR / "parts" / f"{found[1]}.sql").rstrip()
        return re.sub(r"\{([a-z_]+)\}", part, path.read_text())

    return whole(SQL_DIR / f"{name}.sql")


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
