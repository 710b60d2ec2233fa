"""DuckDB statements of job results, used to test the jobs over the same tables.

Each statement reads the landed tables as views named after them. A name in parentheses and braces stands for another
statement, or for a part that several share (``sql/parts``).
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
#: Listings with a row for each candidate: hundreds for every request.
LISTINGS = ["blocked_candidates", "floor_filter", "size_matched_candidates"]


def statement(name: str) -> str:
    """The DuckDB statement of a job, whole."""
    path = SQL_DIR / f"{name}.sql"
    text = (path if path.exists() else SQL_DIR / "parts" / f"{name}.sql").read_text()
    return re.sub(r"\(\{(\w+)\}\)", lambda part: f"(\n{statement(part[1])}\n)", text)


def statements() -> dict[str, str]:
    """Job name to its DuckDB statement, without the ``LISTINGS``."""
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem not in LISTINGS}
